"""Audit and repair data written by the legacy loader.

For a batch of n messages, it inserted the Cartesian product of their names, event IDs and
timestamps (n^3 rows), using one SQL statement per row with the values interpolated unescaped.
"""

from functools import reduce
from operator import mul, or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millrace.conventions import NULL_TEXT
from millrace.functions.identifiers import name_time, or_null_text
from millrace.functions.times import MAX_TZ_OFFSET, TZ_OFFSET_STEP, stamp_time
from millrace.operators.parsing import with_pushdown_barrier, with_fields
from millrace.operators.records import STAGED_FIELDS
from millrace.plans.warehouse import CountedWarehouse
from millrace.schemas import PARSED_MESSAGE

_FIELDS = PARSED_MESSAGE.names


def audit_product_loads(legacy_rows: DataFrame) -> DataFrame:
    """Infer each load's source message count and check that its Cartesian product is complete."""
    combinations = legacy_rows.groupBy("load_ts", *_FIELDS).agg(
        F.count("*").alias("n_copies")
    )
    load_stats = combinations.groupBy("load_ts").agg(
        F.sum("n_copies").alias("n_rows"),
        F.count_distinct("record_name").alias("n_names"),
        F.count_distinct("record_event").alias("n_events"),
        F.count_distinct("record_ts").alias("n_stamps"),
        F.count("*").alias("n_combinations"),
    )
    cube_root = F.round(F.cbrt("n_rows")).cast("bigint")
    is_cube = cube_root * cube_root * cube_root == F.col("n_rows")
    n_expected = F.try_multiply(F.try_multiply("n_names", "n_events"), "n_stamps")
    return load_stats.withColumns(
        {
            "n_messages": F.when(is_cube, cube_root),
            "looks_whole": is_cube & n_expected.eqNullSafe(F.col("n_combinations")),
        }
    )


def repair_product_rows(
    legacy_rows: DataFrame, topic_records: DataFrame, target: CountedWarehouse
) -> None:
    """Overwrite the target with the deduplicated legacy rows that match a published message."""
    has_any_value = reduce(or_, (F.col(name) != NULL_TEXT for name in _FIELDS))
    # Both sides are grouped by the join keys in the same order, which avoids an extra shuffle.
    join_keys = ["record_event", "record_name", "record_ts"]
    stored = (
        legacy_rows.filter(has_any_value)
        .groupBy(*join_keys)
        .agg(F.min("load_ts").alias("load_ts"), F.count("*").alias("n_copies"))
    )
    published = with_fields(topic_records, "value_bytes").select(
        *map(or_null_text, join_keys)
    )
    target.replace(
        target.folders(), stored.join(published.distinct(), join_keys, "left_semi")
    )


def salvage_product_rows(legacy_rows: DataFrame) -> DataFrame:
    """Match names to timestamps by time alone, for loads whose source records have expired.

    The timestamp is set only if exactly one timestamp in the load matches the name. The event ID
    is set only if it is unambiguous within the load.
    """
    # A timestamp matches if it differs by a valid time zone offset, so only seconds that are equal
    # modulo 15 minutes are compared. This avoids a cross join of names and timestamps.
    tz_offset_window = (
        Window.partitionBy("load_ts", F.pmod("second", TZ_OFFSET_STEP))
        .orderBy("second")
        .rangeBetween(-MAX_TZ_OFFSET, MAX_TZ_OFFSET)
    )
    n_matches = F.sum("n_stamps").over(tz_offset_window)
    matched_ts = F.when(
        n_matches == 1, F.first("record_ts", True).over(tz_offset_window)
    )
    matches = (
        _collect_names_and_timestamps_by_second(legacy_rows)
        .withColumns({"n_fitting": n_matches, "record_ts": matched_ts})
        .select(
            "load_ts", F.explode("names").alias("record_name"), "n_fitting", "record_ts"
        )
    )
    return matches.join(
        _find_unambiguous_events(legacy_rows), ["load_ts", "record_name"], "left"
    )


def _collect_names_and_timestamps_by_second(legacy_rows: DataFrame) -> DataFrame:
    """Collect names (a bounded list) and count distinct timestamps per load and second.

    A timestamp also counts toward the previous second, because the producer read its clock twice.
    """
    name_second = F.unix_seconds(name_time(F.col("record_name")))
    ts_second = F.unix_seconds(stamp_time(F.col("record_ts")))
    names = legacy_rows.select("load_ts", "record_name").distinct()
    timestamps = legacy_rows.select("load_ts", "record_ts").distinct()
    timestamps = timestamps.withColumn(
        "second", F.explode(F.array(ts_second - 1, ts_second))
    )
    return (
        with_pushdown_barrier(names, {"second": name_second})
        .unionByName(timestamps, allowMissingColumns=True)
        .filter(F.col("second").isNotNull())
        .groupBy("load_ts", "second")
        .agg(
            F.collect_list("record_name").alias("names"),
            F.count("record_ts").alias("n_stamps"),
            F.min("record_ts").alias("record_ts"),
        )
    )


def _find_unambiguous_events(legacy_rows: DataFrame) -> DataFrame:
    pair = F.struct("record_name", "record_event")
    loads = legacy_rows.groupBy("load_ts").agg(
        F.min(pair).alias("low"), F.max(pair).alias("high")
    )
    unambiguous = loads.filter(F.col("low") == F.col("high")).select("load_ts", "low.*")
    return unambiguous.filter(F.col("record_event") != NULL_TEXT)


def audit_unsafe_batches(staged_messages: DataFrame) -> DataFrame:
    """Find batches with values that would break unescaped SQL and count the affected statements.

    The statement count is null if it overflows a bigint, which requires millions of rows.
    """
    unsafe_flags = [
        F.coalesce(F.col(name).rlike(r"['\\\r\n]"), F.lit(False))
        for name in STAGED_FIELDS
    ]

    def multiply_counts(counts: list[Column]) -> Column:
        return reduce(mul, (count.cast("decimal(38, 0)") for count in counts))

    n_affected = multiply_counts([F.count("*")] * 3) - multiply_counts(
        [F.count_if(~flag) for flag in unsafe_flags]
    )
    return (
        staged_messages.groupBy("batch_id")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_if(reduce(or_, unsafe_flags)).alias("n_unsafe_rows"),
            n_affected.try_cast("bigint").alias("n_unsafe_statements"),
        )
        .filter(F.col("n_unsafe_rows") > 0)
    )
