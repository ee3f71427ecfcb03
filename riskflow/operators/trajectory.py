"""Ordered per-user sequences without putting one busy user into one task.

A user's trajectory is its events ordered by (timestamp, event_id).  Most
users have few events: ``Window.partitionBy(user)`` numbers and sums them in
one shuffle.  That plan sends every event of a user to a single task, so a
shared account holding a large share of all rows would run on one core.  The
events of users beyond ``max_rows`` are therefore split into chunks of
(user, time bucket), and a chunk that is still too large, such as a burst of
one user within a minute, into row ranges of the same order:

1. Events are numbered and summed inside their chunk (a window partitioned by
   the chunk, so no task holds more of one user than a chunk).
2. The last row of every chunk gives chunk totals; a window over this small
   chunk table gives each chunk its offset and the last values of the chunks
   before it.
3. Joining the offsets back yields each event's 1-based position ``_seq``, its
   predecessor's values, values carried forward and inclusive prefix sums.

Rolling means over the previous N events then come from prefix sums:
sum(i-N .. i-1) = P(i-1) - P(i-N-1), where P(i-N-1) is a lag in the window or,
for busy users, fetched by an equi-join on (user, _seq), a key with no skew.  All sums are exact: whole steps of 1e-10
for means, and DECIMAL sums of coordinates in steps of 1e-11 and of their exact
squares for deviations.  So neither the difference of two large prefix sums nor
the variance formula loses digits, however long the sequence.

Inputs must have non-NULL order columns; summed values must be non-NULL and
below 1000.  Rows without a key belong to no sequence and are left out.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskflow.sources.tables import stored

DEFAULT_CHUNK_SECONDS = 900
#: Larger sequences and chunks are split; sums of so many values below 1000 fit into a LONG.
MAX_CHUNK_ROWS = 500_000
#: Values are summed in steps of one over this number.
STEPS = 10_000_000_000
PREFIX_SUM = "decimal(30,0)"
# Summands of exact sums (values up to 999, in steps of 1e-11) and running sums of their squares.
EXACT = "decimal(14,11)"
EXACT_SQUARES = "decimal(38,22)"
EXACT_SUM = "decimal(30,11)"


def _keys(key) -> list[str]:
    return [key] if isinstance(key, str) else list(key)


def time_bucket(ts: str | Column, seconds: int) -> Column:
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.floor(F.unix_micros(ts) / F.lit(seconds * 1_000_000)).cast("long")


def suggest_chunk_seconds(table: DataFrame, key="user_id", time_col: str = "timestamp",
                          target_rows: int = 1_000_000) -> int:
    """Chunk length that keeps the busiest key near ``target_rows`` events per chunk.

    Meant for a stored table: it reads only the key and time columns, in one
    aggregate, and returns a length between 1 second and 1 day.
    """
    keys = _keys(key)
    per_key = table.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"), F.min(time_col).alias("_lo"),
                                       F.max(time_col).alias("_hi"))
    row = per_key.agg(F.max_by(F.struct("_n", "_lo", "_hi"), "_n").alias("m")).first()
    if row is None or row["m"] is None:
        return DEFAULT_CHUNK_SECONDS
    n, lo, hi = row["m"]["_n"], row["m"]["_lo"], row["m"]["_hi"]
    span = max(1.0, (hi - lo).total_seconds()) if lo is not None and hi is not None else 86400.0
    return int(min(86400, max(1, span * target_rows / max(n, 1))))


def _in_steps(c: str | Column) -> Column:
    """A value in whole steps, for exact sums."""
    return F.round((F.col(c) if isinstance(c, str) else c).cast("double") * STEPS).cast("long")


def from_steps(total: Column) -> Column:
    """The DOUBLE value of a difference of prefix sums."""
    return total.cast("double") / STEPS


def _numbered_chunks(events: DataFrame, keys: list[str], order: list[str], time_col: str, chunk_seconds: int,
                     max_rows: int) -> DataFrame:
    """``events``, stored, with their chunk (_chunk, _range); no chunk has many more than ``max_rows`` rows.

    Only chunks beyond the limit are sorted by range, so ordinary data pays
    for one count.
    """
    base = stored(events.withColumn("_chunk", time_bucket(time_col, chunk_seconds)), "sequence")
    # At most one large chunk for every ``max_rows`` rows.
    large = base.groupBy(*keys, "_chunk").agg(F.count(F.lit(1)).alias("_rows")).where(F.col("_rows") > max_rows)
    large = stored(large, "large-chunks")
    rows = large.agg(F.sum("_rows")).first()[0]
    if not rows:
        return base.withColumn("_range", F.lit(0))
    names = large.drop("_rows")
    same = [base[c].eqNullSafe(names[c]) for c in (*keys, "_chunk")]
    ranged = base.join(names, same, "left_semi").repartitionByRange(-(-rows // max_rows) + 1, *keys, "_chunk", *order)
    split = stored(ranged.withColumn("_range", F.spark_partition_id()), "ranges")
    return base.join(names, same, "left_anti").withColumn("_range", F.lit(0)).unionByName(split)


def sequence(events: DataFrame, key="user_id", order: Sequence[str] = ("timestamp", "event_id"),
             lag_cols: Sequence[str] = (), sum_cols: Sequence[str] = (),
             square_cols: Sequence[str] = (), chunk_seconds: int = DEFAULT_CHUNK_SECONDS,
             time_col: str | None = None, carry_cols: Sequence[str] = (), max_rows: int = MAX_CHUNK_ROWS,
             frame_rows: int | None = None, same_cols: Sequence[str] | Mapping[str, Column] = (),
             is_stored: bool = False) -> DataFrame:
    """Add ``_seq`` (1-based position per key), ``prev_<c>``, ``last_<c>`` and prefix sums.

    * ``lag_cols``: ``prev_<c>`` holds the previous event's value (NULL first).
    * ``carry_cols``: ``last_<c>`` holds the latest non-NULL value up to the
      event, its own included.
    * ``sum_cols``: ``_cum_<c>`` is the exact inclusive prefix sum in whole
      steps; :func:`from_steps` turns a difference into a value.
    * ``square_cols``: ``_cumx_<c>`` and ``_cumsq_<c>`` are exact inclusive
      prefix sums of the value and its square (DECIMAL).
    * ``frame_rows``: adds the prefix sums before the previous so many events,
      which :func:`rolling_previous` then needs no join for.
    * ``same_cols``: ``_same`` counts the key's events, at any time, that have
      equal (non-NULL) values in these columns.  Given by name with their
      expressions, they are added after the shuffle and need not be moved.
    * ``is_stored``: ``events`` come straight from a stored table and need not
      be stored again.
    """
    keys = _keys(key)
    order = list(order)
    time_col = time_col or order[0]
    late_cols = dict(same_cols) if isinstance(same_cols, Mapping) else {}
    base = events.dropna(subset=[*keys, time_col])
    if not is_stored:
        base = stored(base, "sequence")
    # At most one busy key for every ``max_rows`` rows.
    busy = stored(base.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows")).where(F.col("_rows") > max_rows).drop("_rows"), "busy-keys")
    some_busy = not busy.isEmpty()
    short = base.join(busy, keys, "left_anti") if some_busy else base
    w = Window.partitionBy(*keys).orderBy(*order)
    w_cum = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = {"_seq": F.row_number().over(w).cast("long")}
    out |= {f"prev_{c}": F.lag(c).over(w) for c in lag_cols}
    out |= {f"last_{c}": F.last(c, ignorenulls=True).over(w_cum) for c in carry_cols}
    out |= {f"_cum_{c}": F.sum(_in_steps(c)).over(w_cum).cast(PREFIX_SUM) for c in sum_cols}
    for c in square_cols:
        x = F.col(c).cast(EXACT)
        out |= {f"_cumx_{c}": F.sum(x).over(w_cum).cast(EXACT_SUM), f"_cumsq_{c}": F.sum(x * x).over(w_cum).cast(EXACT_SQUARES)}
    short = short.withColumns(out)
    if frame_rows is not None:
        short = short.withColumns({back: F.lag(c, frame_rows + 1).over(w) for c, back in _edges(sum_cols, square_cols).items()})
    if same_cols:
        short = short.withColumns(late_cols).withColumn("_same", F.count(F.lit(1)).over(Window.partitionBy(*keys, *same_cols)))
    if not some_busy:
        return short

    chunks = _numbered_chunks(base.join(busy, keys, "left_semi"), keys, order, time_col, chunk_seconds, max_rows)
    long = stored(_chunked_sequence(chunks, keys, order, lag_cols, sum_cols, square_cols, carry_cols), "busy-sequence")
    rows = long
    if frame_rows is not None:
        rows = _with_edges(rows, keys, frame_rows, sum_cols, square_cols)
    if same_cols:
        same = long.withColumns(late_cols).groupBy(*keys, *same_cols).agg(F.count(F.lit(1)).alias("_same"))
        rows = rows.withColumns(late_cols).join(same, [*keys, *same_cols])
    return short.unionByName(rows)


def _chunked_sequence(base: DataFrame, keys: list[str], order: list[str], lag_cols: Sequence[str], sum_cols: Sequence[str],
                      square_cols: Sequence[str], carry_cols: Sequence[str]) -> DataFrame:
    """The columns of :func:`sequence` for numbered chunks, put together from chunk offsets."""
    chunk = [*keys, "_chunk", "_range"]
    w_local = Window.partitionBy(*chunk).orderBy(*order)
    w_cum = w_local.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    w_all = Window.partitionBy(*chunk)
    local_cols = {"_lrn": F.row_number().over(w_local), "_ln": F.count(F.lit(1)).over(w_all)}
    for c in lag_cols:
        local_cols[f"_lprev_{c}"] = F.lag(c).over(w_local)
    for c in carry_cols:
        local_cols[f"_llast_{c}"] = F.last(c, ignorenulls=True).over(w_cum)
    for c in sum_cols:
        local_cols[f"_lcum_{c}"] = F.sum(_in_steps(c)).over(w_cum)
    for c in square_cols:
        x = F.col(c).cast(EXACT)
        local_cols[f"_lcumx_{c}"] = F.sum(x).over(w_cum).cast(EXACT_SUM)
        local_cols[f"_lcumsq_{c}"] = F.sum(x * x).over(w_cum).cast(EXACT_SQUARES)
    local = base.withColumns(local_cols)

    # One row per non-empty chunk: its size, totals and last values.
    chunk_vals = ["_ln"] + [f"_lcum_{c}" for c in sum_cols] + [f"_llast_{c}" for c in carry_cols]
    chunk_vals += [f"_lcumx_{c}" for c in square_cols] + [f"_lcumsq_{c}" for c in square_cols]
    chunks = local.filter(F.col("_lrn") == F.col("_ln")).select(
        *chunk, *chunk_vals, *[F.col(c).alias(f"_last_{c}") for c in lag_cols])
    w_chunks = Window.partitionBy(*keys).orderBy("_chunk", "_range")
    w_before = w_chunks.rowsBetween(Window.unboundedPreceding, -1)
    offsets = {"_off_n": F.coalesce(F.sum("_ln").over(w_before), F.lit(0)).cast("long")}
    for c in sum_cols:
        offsets[f"_off_{c}"] = F.coalesce(F.sum(F.col(f"_lcum_{c}").cast("decimal(20,0)")).over(w_before),
                                          F.lit(0)).cast(PREFIX_SUM)
    for c in square_cols:
        offsets[f"_offx_{c}"] = F.coalesce(F.sum(f"_lcumx_{c}").over(w_before), F.lit(0)).cast(EXACT_SUM)
        offsets[f"_offsq_{c}"] = F.coalesce(F.sum(f"_lcumsq_{c}").over(w_before), F.lit(0)).cast(EXACT_SQUARES)
    for c in lag_cols:
        offsets[f"_plast_{c}"] = F.lag(f"_last_{c}").over(w_chunks)
    for c in carry_cols:
        offsets[f"_pkept_{c}"] = F.last(f"_llast_{c}", ignorenulls=True).over(w_before)
    chunk_offsets = chunks.select(*chunk, *[v.alias(k) for k, v in offsets.items()])

    joined = local.join(chunk_offsets, on=chunk, how="inner")
    out = {"_seq": (F.col("_off_n") + F.col("_lrn")).cast("long")}
    for c in lag_cols:
        out[f"prev_{c}"] = F.when(F.col("_lrn") == 1, F.col(f"_plast_{c}")).otherwise(F.col(f"_lprev_{c}"))
    for c in carry_cols:
        out[f"last_{c}"] = F.coalesce(f"_llast_{c}", f"_pkept_{c}")
    for c in sum_cols:
        out[f"_cum_{c}"] = (F.col(f"_off_{c}") + F.col(f"_lcum_{c}")).cast(PREFIX_SUM)
    for c in square_cols:
        out[f"_cumx_{c}"] = (F.col(f"_offx_{c}") + F.col(f"_lcumx_{c}")).cast(EXACT_SUM)
        out[f"_cumsq_{c}"] = (F.col(f"_offsq_{c}") + F.col(f"_lcumsq_{c}")).cast(EXACT_SQUARES)
    drop = [c for c in joined.columns if c.startswith(("_l", "_off", "_plast_", "_pkept_"))] + ["_chunk", "_range"]
    return joined.withColumns(out).drop(*drop)


def _edges(sum_cols: Sequence[str], square_cols: Sequence[str]) -> dict[str, str]:
    """Prefix sums, and the names under which an event has those from before its frame."""
    edges = {f"_cum_{c}": f"_back_{c}" for c in sum_cols}
    return edges | {f"_cum{k}_{c}": f"_back{k}_{c}" for c in square_cols for k in ("x", "sq")}


def _with_edges(seq: DataFrame, keys: list[str], rows: int, sum_cols: Sequence[str], square_cols: Sequence[str]) -> DataFrame:
    """``seq`` with the prefix sums from before the previous ``rows`` events, by a join on the position."""
    # The row at position j is the lower edge for the row at j + rows + 1.
    back = seq.select(*keys, (F.col("_seq") + rows + 1).alias("_seq"),
                      *[F.col(c).alias(name) for c, name in _edges(sum_cols, square_cols).items()])
    return seq.join(back, on=[*keys, "_seq"], how="left")


def rolling_previous(seq: DataFrame, key, rows: int, mean_cols: Sequence[str] = (),
                     std_cols: Sequence[str] = (), prefix: str = "") -> DataFrame:
    """Means (and sample deviations) over the previous ``rows`` events.

    ``seq`` comes from :func:`sequence` with ``mean_cols`` in ``sum_cols`` and
    ``std_cols`` in ``square_cols``; its ``frame_rows``, if given, must be
    ``rows``.  Adds ``_frame_n`` (events in the frame),
    ``{prefix}avg_<c>`` (NULL for an empty frame) and ``{prefix}std_<c>``
    (NULL with fewer than two events).  The current event is excluded.
    """
    ready = set(_edges(mean_cols, std_cols).values()) <= set(seq.columns)
    joined = seq if ready else _with_edges(seq, _keys(key), rows, mean_cols, std_cols)
    n = F.least(F.col("_seq") - 1, F.lit(rows))
    out = {"_frame_n": n.cast("long")}
    for c in mean_cols:
        total = F.col(f"_cum_{c}") - _in_steps(c) - F.coalesce(F.col(f"_back_{c}"), F.lit(0))
        out[f"{prefix}avg_{c}"] = F.when(n > 0, from_steps(total) / n)
    for c in std_cols:
        x = F.col(c).cast(EXACT)
        s = F.col(f"_cumx_{c}") - x - F.coalesce(F.col(f"_backx_{c}"), F.lit(0))
        q = F.col(f"_cumsq_{c}") - x * x - F.coalesce(F.col(f"_backsq_{c}"), F.lit(0))
        # n·Σx² - (Σx)², exact for frames of up to 50,000 events
        spread = (q.cast("decimal(32,22)") * n.cast("decimal(6,0)") - s.cast("decimal(19,11)") * s.cast("decimal(19,11)"))
        var = spread.cast("double") / (n * (n - 1.0))
        out[f"{prefix}std_{c}"] = F.when(n > 1, F.sqrt(F.greatest(var, F.lit(0.0))))
    drop = [c for c in joined.columns if c.startswith("_back")]
    return joined.withColumns(out).drop(*drop)
