"""Sequence model and action values: forward-backward and Viterbi against path
enumeration, likelihood growth, and sweeps against a hand-computed case."""

from __future__ import annotations

import datetime as dt
import itertools
import os

import numpy as np
import pytest

from quarry.plans import sequences


def _paths(obs, start, trans, emit):
    k = len(start)
    for path in itertools.product(range(k), repeat=len(obs)):
        sc = start[path[0]] + sum(emit[s, o] for s, o in zip(path, obs))
        sc += sum(trans[a, b] for a, b in zip(path[:-1], path[1:]))
        yield path, sc


def test_forward_backward_and_viterbi_match_enumeration():
    rng = np.random.default_rng(0)
    k, n_obs = 3, 4
    start, trans, emit = rng.normal(size=k), rng.normal(size=(k, k)), rng.normal(size=(k, n_obs))
    obs = np.array([0, 3, 1, 1, 2])
    paths = list(_paths(obs, start, trans, emit))
    scores = np.array([s for _, s in paths])
    log_z = np.logaddexp.reduce(scores)
    got_z, e_start, e_trans = sequences._forward_backward(obs, start, trans, emit)
    assert got_z == pytest.approx(log_z)
    probs = np.exp(scores - log_z)
    want_start = np.zeros(k)
    want_trans = np.zeros((k, k))
    for (path, _), p in zip(paths, probs):
        want_start[path[0]] += p
        for a, b in zip(path[:-1], path[1:]):
            want_trans[a, b] += p
    assert e_start == pytest.approx(want_start)
    assert e_trans == pytest.approx(want_trans)
    best_path, best = max(paths, key=lambda x: x[1])
    got_path, got_score = sequences.viterbi(obs, start, trans, emit)
    assert tuple(got_path) == best_path and got_score == pytest.approx(best)


def test_training_raises_likelihood(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    seqs, emit, start, trans, history, names = sequences._model(spark, root, rounds=8)
    assert all(b >= a - 1e-9 for a, b in zip(history, history[1:]))
    labelled = sequences.label_sequences(seqs, start, trans, emit, names)
    assert labelled.count() == sequences.ordered_events(spark, root).count()


def test_fitting_collects_counts_instead_of_sequences(spark, root, monkeypatch):
    events = sequences.ordered_events(spark, root).cache()
    jobs = [r["states"] for r in sequences.sequences(events).collect()]
    start, trans = np.zeros(7), np.zeros((7, 7))
    for states in jobs:
        start[states[0]] += 1
        for a, b in zip(states[:-1], states[1:]):
            trans[a, b] += 1

    collected = []
    frame = type(events)
    collect = frame.collect

    def counted(df):
        rows = collect(df)
        collected.append((df.columns, len(rows)))
        return rows

    monkeypatch.setattr(frame, "collect", counted)
    sequences._model(spark, root, rounds=1)
    assert collected and all("states" not in columns and n < len(jobs) for columns, n in collected), collected
    got_start, got_trans = sequences.observed_counts(events)
    assert (got_start == start).all() and (got_trans == trans).all()


def test_action_values_hand_case():
    # Made-up log: A -> B (reward 0) then B -> FINISHED (terminal, reward 1), twice;
    # A -> FAILED (terminal, reward -1) once.
    stats = [
        {"s": "A", "a": "B", "r": 0.0, "s2": "B", "a2": "FINISHED", "terminal": False, "n": 2},
        {"s": "B", "a": "FINISHED", "r": 1.0, "s2": "FINISHED", "a2": None, "terminal": True, "n": 2},
        {"s": "A", "a": "FAILED", "r": -1.0, "s2": "FAILED", "a2": None, "terminal": True, "n": 1},
    ]
    q, _ = sequences.sweep_action_values(stats, "q_learning", gamma=0.5)
    assert q[("B", "FINISHED")][0] == pytest.approx(1.0)
    assert q[("A", "B")][0] == pytest.approx(0.5)
    assert q[("A", "FAILED")] == (pytest.approx(-1.0), 1)
    s, _ = sequences.sweep_action_values(stats, "sarsa", gamma=0.5)
    assert s[("A", "B")][0] == pytest.approx(0.5)


def _events(spark, jobs):
    """Made-up events, an hour apart, from lists of statuses."""
    rows = [(f"j{j}", 100 * j + i, dt.datetime(2026, 1, 5 + i // 24, i % 24), s) for j, job in enumerate(jobs) for i, s in enumerate(job)]
    return sequences.numbered_events(spark.createDataFrame(rows, "app_id string, event_id long, event_ts timestamp, status string"))


def test_unlisted_statuses_are_states(spark):
    """PREEMPTED lies between ACCEPTED and RUNNING, so these two never follow each other."""
    events = _events(spark, [["ACCEPTED", "preempted", "RUNNING", None]])
    assert sequences.state_names(events) == ["ACCEPTED", "RUNNING", "", "PREEMPTED"]
    steps = {(r.s, r.a) for r in sequences.transition_stats(events).collect()}
    assert steps == {("ACCEPTED", "PREEMPTED"), ("PREEMPTED", "RUNNING"), ("RUNNING", "")}
    assert {r.obs for r in events.collect()} == {0, 12}


def test_traces_match_a_plain_loop(spark):
    jobs = [["NEW", "RUNNING", "RUNNING", "FINISHED"], ["NEW", "RUNNING", "FAILED", "RUNNING", "RUNNING"], ["NEW", "RUNNING"], ["KILLED"]]
    gamma, fade, sweeps = 0.8, 0.5, 7
    reward, q = {"FINISHED": 1.0, "FAILED": -1.0, "KILLED": -1.0}, {}
    for _ in range(sweeps):
        moved, visits = {}, {}
        for job in jobs:
            trace = {}
            for t, (s, a) in enumerate(zip(job, job[1:])):
                if s in reward:
                    trace = {}
                    continue
                after = 0.0 if a in reward or t + 2 >= len(job) else q.get((a, job[t + 2]), 0.0)
                error = reward.get(a, 0.0) + gamma * after - q.get((s, a), 0.0)
                trace[s, a] = trace.get((s, a), 0.0) + 1
                visits[s, a] = visits.get((s, a), 0) + 1
                for step, share in trace.items():
                    moved[step] = moved.get(step, 0.0) + error * share
                trace = {step: share * gamma * fade for step, share in trace.items()}
        q = {step: q.get(step, 0.0) + moved[step] / n for step, n in visits.items()}
    events = _events(spark, jobs)
    got = sequences.traced_values(sequences.sequences(events), sequences.state_names(events), gamma, fade, tol=0, max_sweeps=sweeps)
    assert {k: v[0] for k, v in got.items()} == pytest.approx(q) and {k: v[1] for k, v in got.items()} == visits
