"""Job status sequences: action values from logged transitions, a linear-chain sequence
model with fixed emissions, and best-path labelling.

States are the upper-cased statuses that occur in the data. The observation of an event is 0 for
a job's first event, else 1 + floor(log2(1 + seconds since the event before)). Model-sized statistics (transition counts, expected counts) are
summed by Spark; the sweeps and gradient steps run on those small tables.

Each job's events are gathered into one ordered sequence (a job's polls over its
lifetime), so one job is handled by one task.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.plans.jobs import TERMINAL, job_events
from quarry.session import checkpoint_dir

LIFE = ["NEW", "SUBMITTED", "ACCEPTED", "RUNNING", "FINISHED", "FAILED", "KILLED"]
REWARD = {"FINISHED": 1.0, "FAILED": -1.0, "KILLED": -1.0}


def ordered_events(spark: SparkSession, root: str) -> DataFrame:
    """Events, each once, with state number, gap symbol and position within the job."""
    return numbered_events(job_events(spark, root).dropDuplicates(["event_id"]))


def numbered_events(events: DataFrame) -> DataFrame:
    """Every status found is a state: the usual ones in the order of a job's life, then all
    others by name. A null status counts as an empty one."""
    ev = events.select("app_id", "event_id", "event_ts", F.coalesce(F.upper("status"), F.lit("")).alias("status"))
    found = {r["status"] for r in ev.select("status").distinct().collect()}
    names = [s for s in LIFE if s in found] + sorted(found - set(LIFE))
    w = Window.partitionBy("app_id").orderBy("event_ts", "event_id")
    gap = F.col("event_ts").cast("double") - F.lag(F.col("event_ts").cast("double")).over(w)
    obs = F.when(gap.isNull(), F.lit(0)).otherwise(F.floor(F.log2(F.lit(1.0) + F.greatest(gap, F.lit(0.0)))) + 1)
    return ev.select("app_id", "event_id", "event_ts", "status", (F.array_position(F.lit(names), F.col("status")) - 1).cast("int").alias("state"),
                     obs.cast("int").alias("obs"), F.row_number().over(w).alias("pos"))


def state_names(events: DataFrame) -> list[str]:
    return [r["status"] for r in events.select("state", "status").distinct().orderBy("state").collect()]


def sequences(events: DataFrame) -> DataFrame:
    """``(app_id, event_ids, obs, states)`` arrays in event order."""
    seq = events.groupBy("app_id").agg(F.array_sort(F.collect_list(F.struct("pos", "event_id", "obs", "state"))).alias("s"))
    return seq.select("app_id", F.transform("s", lambda e: e["event_id"]).alias("event_ids"),
                      F.transform("s", lambda e: e["obs"]).alias("obs"),
                      F.transform("s", lambda e: e["state"]).alias("states"))


# --- action values ---------------------------------------------------------------------

def transition_stats(events: DataFrame) -> DataFrame:
    """``(s, a, r, s2, a2, terminal, n)``: the action of a step is the next status; s2 is
    the state reached and a2 the action logged after it (null at the end of the log)."""
    w = Window.partitionBy("app_id").orderBy("pos")
    steps = events.select("app_id", "pos", F.col("status").alias("s"),
                          F.lead("status", 1).over(w).alias("a"), F.lead("status", 2).over(w).alias("a2"))
    steps = steps.filter(F.col("a").isNotNull() & ~F.col("s").isin(*TERMINAL))
    reward = F.coalesce(F.create_map(*[x for k, v in REWARD.items() for x in (F.lit(k), F.lit(v))])[F.col("a")],
                        F.lit(0.0))
    return steps.groupBy("s", "a", F.col("a2")).agg(F.count(F.lit(1)).alias("n")).select(
        "s", "a", reward.alias("r"), F.col("a").alias("s2"), "a2", F.col("a").isin(*TERMINAL).alias("terminal"), "n")


def sweep_action_values(stats: list[dict], method: str, gamma: float = 0.9, tol: float = 1e-9,
                        max_sweeps: int = 1000) -> tuple[dict, int]:
    """Synchronous sweeps: target r at a terminal step, else r + gamma * max_a' Q(s', a')
    (Q-learning) or r + gamma * Q(s', a'_logged) (SARSA); Q(s, a) is the visit-weighted
    mean of its targets."""
    keys = sorted({(t["s"], t["a"]) for t in stats})
    q = {k: 0.0 for k in keys}
    visits = {k: sum(t["n"] for t in stats if (t["s"], t["a"]) == k) for k in keys}
    for sweep in range(1, max_sweeps + 1):
        acc = {k: 0.0 for k in keys}
        for t in stats:
            k = (t["s"], t["a"])
            if t["terminal"]:
                target = t["r"]
            elif method == "q_learning":
                nxt = [v for (s, _), v in q.items() if s == t["s2"]]
                target = t["r"] + gamma * (max(nxt) if nxt else 0.0)
            else:
                target = t["r"] + gamma * (q.get((t["s2"], t["a2"]), 0.0) if t["a2"] is not None else 0.0)
            acc[k] += t["n"] * target
        new = {k: acc[k] / visits[k] for k in keys}
        delta = max((abs(new[k] - q[k]) for k in keys), default=0.0)
        q = new
        if delta < tol:
            return {k: (q[k], visits[k]) for k in keys}, sweep
    return {k: (q[k], visits[k]) for k in keys}, max_sweeps


def traced_values(seqs: DataFrame, names: list[str], gamma: float = 0.9, fade: float = 0.9, tol: float = 1e-6,
                  max_sweeps: int = 100) -> dict[tuple[str, str], tuple[float, int]]:
    """SARSA with eligibility traces over the logged jobs: ``{(state, action): (value, visits)}``.

    What a step learns goes to all steps before it in the job, ``gamma * fade`` as much with each
    step back. A sweep goes through all jobs with the same values and then moves each value by
    the mean of what its visits earned; only these sums reach the driver.
    """
    k = len(names)
    reward = np.array([REWARD.get(s, 0.0) for s in names])
    ends = np.array([s in TERMINAL for s in names])
    q, visits = np.zeros((k, k)), np.zeros((k, k))

    def sweep(batches):
        moved, seen = np.zeros((k, k)), np.zeros((k, k))
        for pdf in batches:
            for states in pdf["states"]:
                credit = 0.0  # what the steps from here on learn, faded back to this one
                for t in range(len(states) - 2, -1, -1):
                    s, a = states[t], states[t + 1]
                    if ends[s]:
                        credit = 0.0
                        continue
                    if ends[a]:
                        after, credit = 0.0, 0.0
                    else:
                        after = q[a, states[t + 2]] if t + 2 < len(states) else 0.0
                    credit = reward[a] + gamma * after - q[s, a] + gamma * fade * credit
                    moved[s, a] += credit
                    seen[s, a] += 1
        s, a = np.nonzero(seen)
        yield pd.DataFrame({"s": s, "a": a, "moved": moved[s, a], "seen": seen[s, a]})

    for _ in range(max_sweeps):
        change = 0.0
        sums = seqs.select("states").mapInPandas(sweep, "s int, a int, moved double, seen double").groupBy("s", "a").agg(
            F.sum("moved").alias("moved"), F.sum("seen").alias("seen")).collect()
        step = np.zeros((k, k))
        for r in sums:
            step[r["s"], r["a"]], visits[r["s"], r["a"]] = r["moved"] / r["seen"], r["seen"]
        q = q + step
        if np.abs(step).max(initial=0) < tol:
            break
    return {(names[s], names[a]): (float(q[s, a]), int(visits[s, a])) for s, a in zip(*np.nonzero(visits))}


def action_values(spark: SparkSession, root: str, gamma: float = 0.9, fade: float = 0.9) -> DataFrame:
    """Values of each state's logged next states by Q-learning, SARSA and SARSA with traces."""
    checkpoint_dir(spark)
    events = ordered_events(spark, root).checkpoint()
    stats = [r.asDict() for r in transition_stats(events).collect()]
    found = {m: sweep_action_values(stats, m, gamma)[0] for m in ("q_learning", "sarsa")}
    found["sarsa_lambda"] = traced_values(sequences(events).checkpoint(), state_names(events), gamma, fade)
    rows = [(method, s, a, float(v), int(n)) for method, q in found.items() for (s, a), (v, n) in q.items()]
    return spark.createDataFrame(rows, "method string, state string, action string, q double, visits long")


# --- linear-chain model ------------------------------------------------------------------

def emission_scores(events: DataFrame) -> np.ndarray:
    """Fixed log P(obs | state) with add-one smoothing, from one grouped count."""
    found = events.groupBy("state", "obs").agg(F.count(F.lit(1)).alias("n")).collect()
    counts = np.ones([max((r[c] for r in found), default=-1) + 1 for c in ("state", "obs")])
    for r in found:
        counts[r["state"], r["obs"]] += r["n"]
    return np.log(counts / counts.sum(axis=1, keepdims=True))


def _forward_backward(obs: np.ndarray, start: np.ndarray, trans: np.ndarray, emit: np.ndarray):
    """Log partition, expected start and transition counts (log-sum-exp throughout)."""
    n, k = len(obs), len(start)
    alpha = np.empty((n, k))
    beta = np.zeros((n, k))
    alpha[0] = start + emit[:, obs[0]]
    for t in range(1, n):
        m = alpha[t - 1][:, None] + trans
        alpha[t] = np.logaddexp.reduce(m, axis=0) + emit[:, obs[t]]
    for t in range(n - 2, -1, -1):
        m = trans + (emit[:, obs[t + 1]] + beta[t + 1])[None, :]
        beta[t] = np.logaddexp.reduce(m, axis=1)
    log_z = np.logaddexp.reduce(alpha[-1])
    e_start = np.exp(alpha[0] + beta[0] - log_z)
    e_trans = np.zeros((k, k))
    for t in range(n - 1):
        m = alpha[t][:, None] + trans + (emit[:, obs[t + 1]] + beta[t + 1])[None, :] - log_z
        e_trans += np.exp(m)
    return log_z, e_start, e_trans


def _expected_counts(seqs: DataFrame, start: np.ndarray, trans: np.ndarray, emit: np.ndarray):
    k = len(start)

    def partial(batches):
        es, et, ll = np.zeros(k), np.zeros((k, k)), 0.0
        for pdf in batches:
            for obs, states in zip(pdf["obs"], pdf["states"]):
                o = np.asarray(obs, dtype=np.int64)
                s = np.asarray(states, dtype=np.int64)
                log_z, a, b = _forward_backward(o, start, trans, emit)
                gold = start[s[0]] + emit[s, o].sum() + trans[s[:-1], s[1:]].sum()
                ll += gold - log_z
                es += a
                et += b
        yield pd.DataFrame({"es": [es.tolist()], "et": [et.ravel().tolist()], "ll": [ll]})

    parts = seqs.select("obs", "states").mapInPandas(partial, "es array<double>, et array<double>, ll double").collect()
    es = np.sum([np.array(p["es"]) for p in parts], axis=0)
    et = np.sum([np.array(p["et"]).reshape(k, k) for p in parts], axis=0)
    return es, et, sum(p["ll"] for p in parts)


def observed_counts(events: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """How many jobs start in each state, and how often each state follows each other one."""
    before = F.lag("state").over(Window.partitionBy("app_id").orderBy("pos"))
    found = events.select(before.alias("before"), "state").groupBy("before", "state").agg(F.count(F.lit(1)).alias("n")).collect()
    k = max((r["state"] for r in found), default=-1) + 1
    start, trans = np.zeros(k), np.zeros((k, k))
    for r in found:
        if r["before"] is None:
            start[r["state"]] = r["n"]
        else:
            trans[r["before"], r["state"]] = r["n"]
    return start, trans


def fit_sequence_model(seqs: DataFrame, observed: tuple[np.ndarray, np.ndarray], emit: np.ndarray,
                       rounds: int = 30, step: float = 0.5):
    """Start and transition scores by gradient ascent on the log-likelihood (observed minus
    expected counts, divided by the number of sequences); emissions stay fixed. Returns
    (start, trans, log-likelihood per round)."""
    k = emit.shape[0]
    obs_start, obs_trans = observed
    n_seq = obs_start.sum()
    start, trans = np.zeros(k), np.zeros((k, k))
    history = []
    for _ in range(rounds):
        es, et, ll = _expected_counts(seqs, start, trans, emit)
        history.append(ll)
        start = start + step * (obs_start - es) / max(n_seq, 1)
        trans = trans + step * (obs_trans - et) / max(n_seq, 1)
    return start, trans, history


def _model(spark: SparkSession, root: str, rounds: int):
    checkpoint_dir(spark)
    events = ordered_events(spark, root).checkpoint(eager=True)
    seqs = sequences(events).checkpoint(eager=True)
    emit = emission_scores(events)
    start, trans, history = fit_sequence_model(seqs, observed_counts(events), emit, rounds)
    return seqs, emit, start, trans, history, state_names(events)


def fit_event_sequence_model(spark: SparkSession, root: str, rounds: int = 30) -> DataFrame:
    """``(kind, from_state, to_state, score)``: learnt start ('start', null, state) and
    transition scores, and the fixed emissions ('emission', state, symbol)."""
    _, emit, start, trans, _, names = _model(spark, root, rounds)
    rows = [("start", None, s, float(x)) for s, x in zip(names, start)]
    rows += [("transition", s, to, float(x)) for s, line in zip(names, trans) for to, x in zip(names, line)]
    rows += [("emission", s, str(o), float(x)) for s, line in zip(names, emit) for o, x in enumerate(line)]
    return spark.createDataFrame(rows, "kind string, from_state string, to_state string, score double")


def viterbi(obs: np.ndarray, start: np.ndarray, trans: np.ndarray, emit: np.ndarray) -> tuple[list[int], float]:
    """Best state path in forward order and its score."""
    n, k = len(obs), len(start)
    score = start + emit[:, obs[0]]
    back = np.zeros((n, k), dtype=np.int64)
    for t in range(1, n):
        m = score[:, None] + trans
        back[t] = m.argmax(axis=0)
        score = m.max(axis=0) + emit[:, obs[t]]
    best = int(score.argmax())
    path = [best]
    for t in range(n - 1, 0, -1):
        best = int(back[t, best])
        path.append(best)
    return path[::-1], float(score.max())


def label_sequences(seqs: DataFrame, start: np.ndarray, trans: np.ndarray, emit: np.ndarray, names: list[str]) -> DataFrame:
    def decode(batches):
        for pdf in batches:
            rows = {"app_id": [], "event_id": [], "pos": [], "state": [], "path_score": []}
            for app, ids, obs in zip(pdf["app_id"], pdf["event_ids"], pdf["obs"]):
                path, sc = viterbi(np.asarray(obs, dtype=np.int64), start, trans, emit)
                for p, (eid, s) in enumerate(zip(ids, path), start=1):
                    rows["app_id"].append(app)
                    rows["event_id"].append(int(eid))
                    rows["pos"].append(p)
                    rows["state"].append(names[s])
                    rows["path_score"].append(sc)
            yield pd.DataFrame(rows)

    return seqs.select("app_id", "event_ids", "obs").mapInPandas(
        decode, "app_id string, event_id long, pos int, state string, path_score double")


def label_event_sequences(spark: SparkSession, root: str, rounds: int = 30) -> DataFrame:
    seqs, emit, start, trans, _, names = _model(spark, root, rounds)
    return label_sequences(seqs, start, trans, emit, names)
