"""Per-user running values over time-ordered rows, split into time buckets.

A window partitioned by user alone sends every row of a user to one task: a
shared device that holds a third of all sessions would be sorted and scanned by
a single task. The helpers here return what such windows return, built from
three pieces that each stay bounded:

* a window over ``(user, bucket)``, where a bucket is a fixed span of time (an
  hour by default), so a very active user is spread over all of its hours;
* one summary row per ``(user, bucket)`` (flag totals, largest gap, first and
  last rows), aggregated from the windowed rows without another shuffle;
* a window over the summary rows partitioned by user, whose size is bounded by
  the number of buckets a user is active in (time span / bucket length), not by
  the number of rows; it carries what came before and after into each bucket.

Rows are ordered by ``(us, tie)``: ``us`` is an epoch-microsecond column and
``tie`` (a session id) orders rows with equal times. Rows with a NULL user form
one group, as they would in a window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DAY_US = 86_400_000_000
HOUR_US = 3_600_000_000

_U, _NU, _B = "_sq_u", "_sq_nu", "_sq_b"
_KEY = (_U, _NU, _B)


def _keyed(df: DataFrame, user: str, us: str, bucket_us: int) -> DataFrame:
    return df.withColumns({
        _U: F.coalesce(F.col(user), F.lit("")),
        _NU: F.col(user).isNull(),
        _B: F.floor(F.col(us) / F.lit(bucket_us)).cast("long"),
    })


def running_context(df: DataFrame, user: str, us: str, tie: str, *, counts: dict[str, Column] | None = None,
                    lags: dict[str, tuple[str, int]] | None = None, leads: dict[str, str] | None = None,
                    max_gap: str | None = None, order_kind: str | None = None,
                    bucket_us: int = HOUR_US) -> DataFrame:
    """Add running values to each row, as windows over the user's whole sequence would.

    * ``counts[name] = flag``: number of earlier rows of the user whose ``flag`` is true
      (``F.lit(True)`` gives the row's 0-based position).
    * ``lags[name] = (column, n)``: ``column`` of the row ``n`` places earlier.
    * ``leads[name] = column``: ``column`` of the next row.
    * ``max_gap``: name of the largest difference of ``us`` between consecutive rows up to
      and including this row (NULL for the first row).
    * ``order_kind``: an optional int column ordered between ``us`` and ``tie``.
    """
    counts, lags, leads = counts or {}, lags or {}, leads or {}
    depth = max([n for _, n in lags.values()] + [0])
    back_cols = sorted({c for c, _ in lags.values()})
    fwd_cols = sorted(set(leads.values()))
    order = [us] + ([order_kind] if order_kind else []) + [tie]

    flags = {f"_sq_f{i}": F.coalesce(flag.cast("int"), F.lit(0)) for i, flag in enumerate(counts.values())}
    rows = _keyed(df, user, us, bucket_us).withColumns(flags)
    w = Window.partitionBy(*_KEY).orderBy(*order)
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)

    inner = {"_sq_rn": F.row_number().over(w), "_sq_n": F.count(F.lit(1)).over(whole)}
    inner.update({f"_sq_in{f}": F.coalesce(F.sum(f).over(before), F.lit(0)) for f in flags})
    inner.update({f"_sq_l{j}_{c}": F.lag(c, j).over(w) for c in back_cols for j in range(1, depth + 1)})
    inner.update({f"_sq_n1_{c}": F.lead(c, 1).over(w) for c in fwd_cols})
    if max_gap:
        inner["_sq_g"] = F.col(us) - F.lag(us, 1).over(w)
    rows = rows.withColumns(inner)
    if max_gap:
        rows = rows.withColumn("_sq_ing", F.max("_sq_g").over(w.rowsBetween(Window.unboundedPreceding, 0)))

    # One summary row per (user, bucket); the rows are already partitioned by these keys.
    summary = [F.sum(f).alias(f"_sq_t{f}") for f in flags]
    if back_cols:
        summary += [F.max(F.when(F.col("_sq_rn") == F.col("_sq_n") - j, F.struct(*back_cols))).alias(f"_sq_last{j}")
                    for j in range(depth)]
    if fwd_cols:
        summary.append(F.max(F.when(F.col("_sq_rn") == 1, F.struct(*fwd_cols))).alias("_sq_first"))
    if max_gap:
        summary += [F.max("_sq_g").alias("_sq_tg"), F.min(us).alias("_sq_lo"), F.max(us).alias("_sq_hi")]
    if not summary:
        summary.append(F.count(F.lit(1)).alias("_sq_cnt"))
    buckets = rows.groupBy(*_KEY).agg(*summary)

    # Carry across buckets: a window over at most (time span / bucket length) rows per user.
    wb = Window.partitionBy(_U, _NU).orderBy(_B)
    earlier = wb.rowsBetween(Window.unboundedPreceding, -1)
    carry = {f"_sq_c{f}": F.coalesce(F.sum(f"_sq_t{f}").over(earlier), F.lit(0)) for f in flags}
    if back_cols:
        # The last ``depth`` rows before the bucket, oldest first (every bucket holds a row).
        recent = [F.lag(f"_sq_last{j}", k).over(wb) for k in range(depth, 0, -1) for j in range(depth - 1, -1, -1)]
        carry["_sq_prev"] = F.filter(F.array(*recent), lambda x: x.isNotNull())
    if fwd_cols:
        carry["_sq_next"] = F.lead("_sq_first", 1).over(wb)
    if max_gap:
        carry["_sq_bg"] = F.col("_sq_lo") - F.lag("_sq_hi", 1).over(wb)
    buckets = buckets.withColumns(carry)
    if max_gap:
        buckets = buckets.withColumn("_sq_cg", F.max(F.greatest("_sq_tg", "_sq_bg")).over(earlier))
    buckets = buckets.select(*_KEY, *[c for c in buckets.columns if c.startswith(("_sq_c", "_sq_prev", "_sq_next",
                                                                                 "_sq_bg"))])

    j = rows.join(buckets, list(_KEY), "inner")
    out = {}
    for i, name in enumerate(counts):
        f = f"_sq_f{i}"
        out[name] = (F.col(f"_sq_c{f}") + F.col(f"_sq_in{f}")).cast("long")
    for name, (c, n) in lags.items():
        from_prev = F.get(F.col("_sq_prev"), F.size("_sq_prev") - (F.lit(n) - F.col("_sq_rn") + 1))[c]
        out[name] = F.when(F.col("_sq_rn") > n, F.col(f"_sq_l{n}_{c}")).otherwise(from_prev)
    for name, c in leads.items():
        out[name] = F.when(F.col("_sq_rn") < F.col("_sq_n"), F.col(f"_sq_n1_{c}")).otherwise(F.col("_sq_next")[c])
    if max_gap:
        out[max_gap] = F.greatest("_sq_cg", "_sq_bg", "_sq_ing")
    j = j.withColumns(out)
    return j.drop(*[c for c in j.columns if c.startswith("_sq_")])


def counts_between(df: DataFrame, user: str, us: str, tie: str, ranges: dict[str, tuple[Column, Column, Column]],
                   bucket_us: int = HOUR_US) -> DataFrame:
    """Count a user's flagged rows inside per-row time ranges, without a window over the user.

    ``ranges[name] = (flag, lo, hi)``: the number of rows of the same user whose ``flag``
    is true and whose ``us`` lies in ``[lo, hi)``, where ``lo`` and ``hi`` are
    microsecond bounds computed from the row. ``hi`` may be NULL, meaning "rows before
    this one in ``(us, tie)`` order" (the row itself and later rows with an equal
    time are not counted).

    Each bound becomes a probe placed in the user's sequence ahead of the rows at its
    time (one ``explode``, so the input is read once); a running count at the probe
    gives the number of flagged rows before it, and a range is the difference of two
    such counts. The row travels with its probes and is regrouped by ``(user, tie, us)``,
    which must identify a row (exact copies are kept as copies).
    """
    names = list(ranges)
    row_type = df.schema
    flags = [F.coalesce(ranges[n][0].cast("int"), F.lit(0)) for n in names]
    zeros = [F.lit(0)] * len(names)

    def item(kind: int, t: Column, probe: str, values, row: Column) -> Column:
        return F.struct(F.lit(kind).alias("k"), t.cast("long").alias("t"), F.lit(probe).alias("p"),
                        *[v.alias(f"f{i}") for i, v in enumerate(values)], row.alias("row"))

    no_row = F.lit(None).cast(row_type)
    items = [item(1, F.col(us), "row", flags, F.struct(*[F.col(c) for c in df.columns]))]
    for i, n in enumerate(names):
        items.append(item(0, ranges[n][1], f"lo{i}", zeros, no_row))
        items.append(item(0, ranges[n][2], f"hi{i}", zeros, no_row))
    seq = df.select(F.col(user).alias("_cb_user"), F.col(tie).alias("_cb_tie"), F.col(us).alias("_cb_key"),
                    F.explode(F.filter(F.array(*items), lambda x: x["t"].isNotNull())).alias("_cb"))
    seq = seq.select("_cb_user", "_cb_tie", "_cb_key", "_cb.*")
    # Probes sit before real rows of equal time (kind 0 < 1); among probes the order does not matter.
    seq = seq.withColumn("_cb_order", F.when(F.col("k") == 1, F.col("_cb_tie")))
    seq = running_context(seq, "_cb_user", "t", "_cb_order", order_kind="k",
                          counts={f"_cb_s{i}": F.col(f"f{i}") for i in range(len(names))}, bucket_us=bucket_us)
    at = [F.first("row", ignorenulls=True).alias("row"), F.count_if(F.col("k") == 1).alias("_cb_copies")]
    for i in range(len(names)):
        s = F.col(f"_cb_s{i}")
        at += [F.max(F.when(F.col("p") == label, s)).alias(f"_cb_{side}{i}")
               for side, label in (("lo", f"lo{i}"), ("hi", f"hi{i}"), ("row", "row"))]
    per_row = seq.groupBy("_cb_user", "_cb_tie", "_cb_key").agg(*at)
    result = {}
    for i, n in enumerate(names):
        hi = F.coalesce(F.col(f"_cb_hi{i}"), F.col(f"_cb_row{i}"))
        result[n] = F.greatest(hi - F.coalesce(F.col(f"_cb_lo{i}"), F.lit(0)), F.lit(0)).cast("long")
    out = per_row.select(F.explode(F.array_repeat(F.col("row"), F.col("_cb_copies").cast("int"))).alias("row"),
                         *[v.alias(k) for k, v in result.items()])
    return out.select("row.*", *names)
