"""Aggregate the request log for many report specs at once, each with its own time range, time zone and zone.

The log is scanned once and pre-aggregated into *cells*: an endpoint's requests between two consecutive boundaries,
where time is split at every spec's range bounds and bucket edges. Each bucket of a spec is a set of cells, called its
*period*. Most periods are shared between specs, so each is aggregated once, and specs and zones are joined to the
results. Requests are never duplicated per spec.

All whole minutes between two bounds belong to the same specs. They therefore share one ``cell`` and period and are
distinguished by ``minute``, so the tables that map them to specs don't grow with the log.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from datetime import datetime, timezone
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    arrays_overlap,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    explode,
    expr,
    isnull,
    lit,
    size,
    sort_array,
    timestamp_micros,
    unix_micros,
    when,
    xxhash64,
)

from amberline.functions.columns import Measures, select_measure_inputs, merge_measures
from amberline.functions.times import MINUTE, SECOND, day_start, local_day, period_start
from amberline.operators.ordered import add_row_number
from amberline.operators.percentiles import (
    aggregate_percentiles,
    input_partition_id,
    pack_values,
    merge_packs,
)
from amberline.operators.rollups import filter_attributable_requests
from amberline.operators.selection import series_order
from amberline.operators.skew import skew_aware_join
from amberline.sinks.scratch import materialize

# Maximum number of specs whose bounds are inlined in one query plan. Additional specs need more passes over the log.
SPECS_PER_PASS = 256

_ALL_ENDPOINTS = "all"

# Until 1972 some time zones had UTC offsets that were not whole minutes, so local midnight could fall mid-minute.
_WHOLE_MINUTE_OFFSETS_SINCE = datetime(1973, 1, 1, tzinfo=timezone.utc)


@dataclass(frozen=True)
class PassLog:
    """The raw or packed requests for one pass, with the sorted bounds and time zones of its specs."""

    rows: DataFrame
    bounds: list[int]
    time_zones: list[str]
    is_packed: bool = False


def in_passes(
    specs: DataFrame, specs_per_pass: int = SPECS_PER_PASS
) -> Iterator[DataFrame]:
    """Yield the valid specs in batches with similar time ranges, always at least one batch.

    ``specs`` is the materialized output of ``validate_specs``.
    """
    if specs_per_pass < 1:
        raise ValueError("specs_per_pass must be at least 1")
    valid_specs = specs.filter(col("status") == "ok")
    spec_count = valid_specs.count()
    if spec_count <= specs_per_pass:
        yield valid_specs
        return
    numbered = materialize(
        add_row_number(valid_specs, [], ["start", "spec_id"], "number")
    )
    for offset in range(0, spec_count, specs_per_pass):
        yield numbered.filter(
            col("number").between(offset + 1, offset + specs_per_pass)
        ).drop("number")


def build_pass_log(
    requests: DataFrame, specs: DataFrame, measures: Measures
) -> PassLog:
    """Materialize the measures and latencies for one batch from ``in_passes``, for reuse at both resolutions.

    Each pack covers one endpoint and minute, or one second if a bound or a local midnight may split that minute.
    """
    log = _filter_log_for_pass(requests, specs)
    minute = period_start("ts", MINUTE)
    is_split = unix_micros(minute).isin(_find_partial_minutes(log.bounds)) | (
        col("ts") < _WHOLE_MINUTE_OFFSETS_SINCE
    )
    pack_start = when(is_split, period_start("ts", SECOND)).otherwise(minute)
    inputs = log.rows.select(
        "entity_id",
        pack_start.alias("ts"),
        "latency_us",
        *select_measure_inputs(measures),
    )
    packs = pack_values(
        inputs,
        ["entity_id", "ts"],
        "latency_us",
        input_partition_id(),
        *merge_measures(measures),
    )
    return replace(log, rows=packs, is_packed=True)


def aggregate_orders(
    requests: DataFrame | PassLog,
    zones: DataFrame,
    specs: DataFrame,
    resolution: str,
    measures: Measures,
    percents: Sequence[int] = (),
) -> DataFrame:
    """Compute measures and latency percentiles per ``spec_id``, ``entity_id`` and bucket for each valid spec.

    ``resolution`` is ``1m`` for clock minutes or ``1d`` for days in the spec's time zone. ``ts`` is the start of the
    full bucket, even if a range bound truncates it, and ``day`` is its local date. When ``percents`` is given,
    ``requests`` may also be the result of ``build_pass_log`` for the same specs.
    """
    if isinstance(requests, PassLog):
        return _aggregate_pass(requests, zones, specs, resolution, measures, percents)
    pass_results = (
        _aggregate_pass(
            _filter_log_for_pass(requests, batch),
            zones,
            batch,
            resolution,
            measures,
            percents,
        )
        for batch in in_passes(specs)
    )
    return reduce(DataFrame.union, pass_results)


def apply_series_caps(
    series: DataFrame, entities: DataFrame, specs: DataFrame, *group_keys: str
) -> DataFrame:
    """Keep the series within each spec's ``series_cap`` and add ``api_name``.

    ``series`` has one row per spec, ``group_keys`` and endpoint. The cap applies to each group separately.
    """
    ranked = add_row_number(
        series.join(entities, "entity_id", "left"),
        ["spec_id", *group_keys],
        series_order(),
        "place",
    )
    with_cap = skew_aware_join(
        ranked, specs.select("spec_id", "series_cap"), ["spec_id"]
    )
    return with_cap.filter(
        isnull("series_cap") | (col("place") <= col("series_cap"))
    ).drop("place", "series_cap")


def _filter_log_for_pass(requests: DataFrame, specs: DataFrame) -> PassLog:
    ranges = specs.select(unix_micros("start"), unix_micros("end"), "tz").collect()
    bounds = sorted({bound for start, end, _ in ranges for bound in (start, end)}) or [
        0
    ]
    min_ts, max_ts = (timestamp_micros(lit(bound)) for bound in (bounds[0], bounds[-1]))
    in_range = filter_attributable_requests(requests).filter(
        (col("ts") >= min_ts) & (col("ts") < max_ts)
    )
    return PassLog(in_range, bounds, sorted({tz for *_, tz in ranges}))


def _aggregate_pass(
    log: PassLog,
    zones: DataFrame,
    specs: DataFrame,
    resolution: str,
    measures: Measures,
    percents: Sequence[int],
) -> DataFrame:
    by_minute = resolution != "1d"
    if by_minute:
        bounds = _add_minute_boundaries(log.bounds)
        cell_keys = {"cell": col("since"), "minute": period_start("ts", MINUTE)}
    else:
        bounds = log.bounds
        cell_keys = {
            "cell": xxhash64("since", *(local_day("ts", tz) for tz in log.time_zones))
        }
    cells = _aggregate_cells(
        log, bounds, cell_keys, measures, keep_latencies=bool(percents)
    )
    scope = coalesce(concat(lit("zone "), "zone_id"), lit(_ALL_ENDPOINTS))
    buckets = materialize(
        _build_buckets(cells, specs.withColumn("scope", scope), bounds, by_minute)
    )
    period_cells = buckets.select(
        "period", "scope", explode("cells").alias("cell")
    ).groupBy("period", "cell")
    periods = materialize(period_cells.agg(collect_set("scope").alias("wanted_for")))

    entity_zones = (
        zones.join(specs, "zone_id", "left_semi")
        .groupBy("entity_id")
        .agg(collect_set(scope).alias("zones"))
    )
    weight = size("values") if percents else None
    scoped = skew_aware_join(
        cells, materialize(entity_zones), ["entity_id"], "left", weight
    )
    scoped = scoped.withColumn(
        "scopes", array_append(coalesce("zones", array()), _ALL_ENDPOINTS)
    )
    matched = skew_aware_join(scoped, periods, ["cell"], weight=weight).filter(
        arrays_overlap("scopes", "wanted_for")
    )
    keys = ["entity_id", "period", "scopes", *(["minute"] if by_minute else [])]
    aggregates = merge_measures(measures)
    if percents:
        sized_by = cells if by_minute else None
        aggregated = aggregate_percentiles(
            matched, keys, "values", percents, *aggregates, sized_by=sized_by
        )
    else:
        aggregated = matched.groupBy(*keys).agg(*aggregates)

    per_scope = aggregated.withColumn("scope", explode("scopes"))
    buckets = buckets.drop("cells")
    if by_minute:
        # Safe to broadcast: the bucket count is bounded by the number of specs per pass, regardless of log size.
        per_spec = per_scope.join(broadcast(buckets), ["period", "scope"])
        per_spec = per_spec.withColumns(
            {"ts": col("minute"), "day": local_day("minute", col("tz"))}
        )
    else:
        per_spec = per_scope.join(buckets, ["period", "scope"])
    return per_spec.drop("period", "scope", "scopes", "minute", "tz")


def _add_minute_boundaries(bounds: list[int]) -> list[int]:
    """Add the start and end of every minute that a bound splits.

    Consecutive bounds then enclose either whole minutes or part of a single minute.
    """
    partial_minutes = _find_partial_minutes(bounds)
    return sorted(
        {*bounds, *partial_minutes, *(start + MINUTE for start in partial_minutes)}
    )


def _find_partial_minutes(bounds: list[int]) -> list[int]:
    return [bound - bound % MINUTE for bound in bounds if bound % MINUTE]


def _aggregate_cells(
    log: PassLog,
    bounds: list[int],
    cell_keys: dict[str, Column],
    measures: Measures,
    keep_latencies: bool,
) -> DataFrame:
    """Aggregate the measures and earliest ``ts`` per endpoint, ``cell_keys`` and preceding bound (``since``)."""
    keys = ["entity_id", "since", *cell_keys]
    measures = measures | {"ts": (F.min, "ts")}
    keyed = log.rows.withColumn(
        "since", expr(_floor_bound_sql("unix_micros(ts)", bounds))
    ).withColumns(cell_keys)
    if log.is_packed:
        return (
            keyed
            if "minute" in cell_keys
            else merge_packs(keyed, keys, *merge_measures(measures))
        )
    inputs = keyed.select(*keys, "latency_us", *select_measure_inputs(measures))
    if keep_latencies:
        return pack_values(inputs, keys, "latency_us", *merge_measures(measures))
    return materialize(inputs.groupBy(*keys).agg(*merge_measures(measures)))


def _floor_bound_sql(value: str, bounds: Sequence[int]) -> str:
    """Build a SQL expression that binary searches the sorted ``bounds`` for the greatest bound <= ``value``."""
    if len(bounds) == 1:
        return f"{bounds[0]}L"
    lower = bounds[: len(bounds) // 2]
    upper = bounds[len(bounds) // 2 :]
    return f"IF({value} < {upper[0]}L, {_floor_bound_sql(value, lower)}, {_floor_bound_sql(value, upper)})"


def _build_buckets(
    cells: DataFrame, specs: DataFrame, bounds: list[int], by_minute: bool
) -> DataFrame:
    """Return each spec's buckets, with their ``cells`` and a hash of those cells as ``period``.

    Only days with requests are included. The whole minutes between two bounds are represented by the first one.
    """
    spec_bounds = F.filter(
        lit(bounds),
        lambda bound: (unix_micros("start") <= bound) & (bound < unix_micros("end")),
    )
    intervals = specs.withColumn("since", explode(spec_bounds))
    day = local_day("ts", col("tz"))
    if by_minute:
        spec_cells = intervals.withColumns(
            {"cell": col("since"), "ts": timestamp_micros("since")}
        )
        bucket_keys = ["tz", period_start("ts", MINUTE).alias("ts")]
    else:
        spec_cells = (
            cells.groupBy("since", "cell")
            .agg(F.min("ts").alias("ts"))
            .join(intervals, "since")
        )
        bucket_keys = [day_start(day, col("tz")).alias("ts"), day.alias("day")]
    return (
        spec_cells.groupBy("spec_id", "scope", *bucket_keys)
        .agg(sort_array(collect_list("cell")).alias("cells"))
        .withColumn("period", xxhash64("cells"))
    )
