"""Infer payload schemas and load topics that have no declared schema."""

from collections.abc import Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, DecimalType, StructField, StructType
from pyspark.util import inheritable_thread_target

from millrace.functions.identifiers import table_folder
from millrace.functions.json_shapes import (
    MASKED_TIMESTAMP,
    json_type,
    extract_nested_values,
)
from millrace.functions.payloads import (
    CORRUPT_RECORD_COLUMN,
    decode_if_json_object,
    parse_json,
    is_valid_record,
)
from millrace.functions.times import iso_instant
from millrace.operators.joins import LookupTable
from millrace.operators.parsing import with_pushdown_barrier
from millrace.plans.payloads import count_payload_shapes
from millrace.schemas import (
    BOOLEAN,
    DOUBLE,
    TIMESTAMP,
    LONG,
    POSITION_COLUMNS,
    STRING,
    columns,
)
from millrace.sources.scratch import materialize
from millrace.sources.tables import empty_dataframe, quoted

# Ordered from narrowest to widest.
_NUMERIC_TYPES = ["integer", "big_integer", "number"]
_SCALAR_TYPES = {
    "boolean": BOOLEAN,
    "instant": TIMESTAMP,
    "integer": LONG,
    "big_integer": DecimalType(38, 0),
    "number": DOUBLE,
}
_CONCURRENT_WRITES = 8

_COLUMN_REPORT = columns(
    topic=STRING,
    column_path=STRING,
    data_type=STRING,
    n_rows=LONG,
    n_filled=LONG,
    n_rescued=LONG,
)


class InferredTables(NamedTuple):
    """The tables of all topics that share a schema, one per subfolder of ``path``."""

    path: str
    schema: StructType
    n_topics: int

    def read(self, spark: SparkSession, topic: str | None = None) -> DataFrame:
        """Read one topic's table, or the union of all tables if ``topic`` is None."""
        df = spark.read.schema(columns(self.schema, folder=STRING)).parquet(self.path)
        predicate = (
            F.lit(True)
            if topic is None
            else F.col("folder") == table_folder(F.lit(topic))
        )
        return df.filter(predicate).drop("folder")

    def __str__(self) -> str:
        return f"{self.path}: {self.n_topics} topics of {self.schema.simpleString()}"


def load_inferred(
    topic_records: DataFrame, folder: str, max_fields: int | None = None
) -> list[InferredTables]:
    """Infer each topic's schema from all its payloads and load it into a table under ``folder``.

    Each JSON path becomes a column of the narrowest type that fits all its values. If types
    conflict, such as a numeric id that is occasionally a string, the column uses the most common
    type and an extra ``NAME_text`` column keeps every value as a string. Unparseable payloads are
    preserved in ``rescued_bytes``.

    Topics with the same schema are written in one job. If a topic has more than ``max_fields``
    paths, the load fails before writing anything.
    """
    spark = topic_records.sparkSession
    topics = materialize(_infer_path_types(topic_records))
    if max_fields is not None and (
        too_wide := topics.filter(F.size("paths") > max_fields).first()
    ):
        raise ValueError(
            f"topic {too_wide.topic} has {len(too_wide.paths)} fields, over {max_fields}"
        )
    schema_lookup = LookupTable(topics.select("topic", "schema_id"), ["topic"])
    schemas = topics.groupBy("schema_id", "paths").agg(
        F.count("*").alias("n_topics"),
        F.min("topic").alias("low"),
        F.max("topic").alias("high"),
    )

    def write_tables(schema: Row) -> InferredTables:
        candidates = topic_records.filter(
            F.col("topic").between(schema.low, schema.high)
        )
        records = schema_lookup.join(candidates, spread_by=["log_offset"])
        typed = _to_typed_rows(
            records.filter(F.col("schema_id") == schema.schema_id), schema.paths
        )
        path = f"{folder}/schema-{schema.schema_id}"
        output = typed.withColumn("folder", table_folder(F.col("topic")))
        output.write.partitionBy("folder").parquet(path)
        return InferredTables(path, typed.schema, schema.n_topics)

    with ThreadPoolExecutor(_CONCURRENT_WRITES) as pool:
        return list(
            pool.map(inheritable_thread_target(spark)(write_tables), schemas.collect())
        )


def describe_inferred(
    spark: SparkSession, inferred_tables: list[InferredTables]
) -> DataFrame:
    """Report the data type and non-null count of each payload column in the loaded tables."""
    reports = (_describe_columns(tables.read(spark)) for tables in inferred_tables)
    return reduce(
        DataFrame.unionByName, reports, empty_dataframe(spark, _COLUMN_REPORT)
    )


def _infer_path_types(topic_records: DataFrame) -> DataFrame:
    """Return each topic's sorted ``paths`` with their inferred types, and a ``schema_id`` hash."""

    def infer_type(value: Column) -> Column:
        text = value["text"]
        type_name = (
            F.when(text == MASKED_TIMESTAMP, "instant")
            .when(text.rlike(r"\A-?\d\z"), "integer")
            .when(text.rlike(r"\A-?\d+\z"), "big_integer")
            .otherwise(json_type(text))
        )
        return F.struct(value["path"].alias("path"), type_name.alias("kind"))

    numeric_rank = F.array_position(F.lit(_NUMERIC_TYPES), F.col("kind"))
    type_family = F.when(numeric_rank > 0, "number").when(
        F.col("kind") != "null", F.col("kind")
    )
    most_common_type = F.max(
        F.when(F.col("family").isNotNull(), F.struct("n", "kind"))
    )["kind"]
    observed_types = F.array_distinct(
        F.transform(extract_nested_values(F.col("outline")), infer_type)
    )
    path_types = (
        count_payload_shapes(topic_records)
        .select("topic", "n_records", F.inline(observed_types))
        .groupBy("topic", "path", type_family.alias("family"))
        .agg(
            F.sum("n_records").alias("n"), F.max_by("kind", numeric_rank).alias("kind")
        )
        .groupBy("topic", "path")
        .agg(
            F.coalesce(most_common_type, F.lit("string")).alias("kind"),
            ((F.count("family") > 1) & (most_common_type != "string")).alias(
                "is_mixed"
            ),
        )
        .groupBy("topic")
        .agg(
            F.sort_array(F.collect_list(F.struct("path", "kind", "is_mixed"))).alias(
                "paths"
            )
        )
    )
    topics = topic_records.select("topic").distinct().join(path_types, "topic", "left")
    paths = F.coalesce("paths", F.array())
    return topics.withColumns({"paths": paths, "schema_id": F.md5(F.to_json(paths))})


@dataclass
class _Node:
    """A node in the payload's schema tree. The child keyed by ``None`` describes array elements."""

    kind: str = "string"
    is_mixed: bool = False
    children: dict[str | None, "_Node"] = field(default_factory=dict)

    def descendant(self, path: list[str | None]) -> "_Node":
        """Return the node at a path relative to this one, creating it if it is missing."""
        return reduce(
            lambda node, key: node.children.setdefault(key, _Node()), path, self
        )

    def data_type(self, *, as_columns: bool) -> DataType:
        """Return the Spark type for parsing, with JSON keys or, if ``as_columns``, column names."""

        def get_type(child: _Node) -> DataType:
            return STRING if child.is_mixed else child.data_type(as_columns=as_columns)

        if self.kind == "array":
            return ArrayType(get_type(self.children.get(None, _Node())))
        if not (fields := self._members()):
            return _SCALAR_TYPES.get(self.kind, STRING)
        names = _unique_column_names(fields) if as_columns else fields
        return StructType(list(map(StructField, names, map(get_type, fields.values()))))

    def with_mixed_typed(self, parsed: Column) -> Column:
        """Cast mixed-type fields to their inferred types and append their raw ``_text`` values."""
        if not self._holds_mixed():
            return parsed
        if self.kind == "array":
            element = self.children.get(None, _Node())
            return (
                parsed
                if element.is_mixed
                else F.transform(parsed, element.with_mixed_typed)
            )
        fields = dict(
            zip(_unique_column_names(self._members()), self._members().values())
        )
        mixed_names = [name for name, child in fields.items() if child.is_mixed]
        values = [child._typed(parsed[name]) for name, child in fields.items()]
        values += [parsed[name] for name in mixed_names]
        names = _unique_column_names(
            [*fields, *(f"{name}_text" for name in mixed_names)]
        )
        rebuilt = F.struct(*(value.alias(name) for name, value in zip(names, values)))
        return F.when(parsed.isNotNull(), rebuilt) if fields else parsed

    def _typed(self, parsed: Column) -> Column:
        data_type = self.data_type(as_columns=False)
        if self.is_mixed and isinstance(data_type, (ArrayType, StructType)):
            parsed = F.from_json(parsed, data_type).cast(
                self.data_type(as_columns=True)
            )
        elif self.is_mixed:
            parsed = (
                iso_instant(parsed)
                if data_type == TIMESTAMP
                else parsed.try_cast(data_type)
            )
        return self.with_mixed_typed(parsed)

    def _members(self) -> dict[str, "_Node"]:
        fields = {key: child for key, child in self.children.items() if key is not None}
        return fields if self.kind == "object" else {}

    def _holds_mixed(self) -> bool:
        return any(
            child.is_mixed or child._holds_mixed() for child in self.children.values()
        )


def _unique_column_names(keys: Iterable[str]) -> Iterator[str]:
    # Keys that differ only in case are distinct JSON fields but would collide as column names.
    seen = set()
    for key in keys:
        name = key or "_"
        while name.lower() in seen:
            name += "_"
        seen.add(name.lower())
        yield name


def _to_typed_rows(records: DataFrame, path_types: list[Row]) -> DataFrame:
    root = _Node("object")
    for path_type in path_types:
        node = root.descendant(path_type.path)
        node.kind, node.is_mixed = path_type.kind, path_type.is_mixed
    is_schema_complete = root.children.pop(CORRUPT_RECORD_COLUMN, None) is None

    payload = F.lit(None).cast(STRING)
    matches_schema = F.lit(False)
    if root.children:
        parsed = parse_json(
            decode_if_json_object(F.col("value_bytes")),
            root.data_type(as_columns=False),
        )
        # Casting renames the fields by position, before anything refers to them by name.
        renamed = parsed.cast(
            root.data_type(as_columns=True).add(CORRUPT_RECORD_COLUMN, STRING)
        )
        records = with_pushdown_barrier(records, {"parsed": renamed})
        payload = root.with_mixed_typed(
            F.col("parsed").dropFields(CORRUPT_RECORD_COLUMN)
        )
        matches_schema = is_valid_record(F.col("parsed")) & F.lit(is_schema_complete)
    rescued = F.when(~matches_schema, F.col("value_bytes"))
    return records.select(
        *POSITION_COLUMNS,
        "key_bytes",
        "sent_at",
        payload.alias("payload"),
        rescued.alias("rescued_bytes"),
    )


def _describe_columns(df: DataFrame) -> DataFrame:
    leaf_types = dict(_iter_leaf_fields(("payload",), df.schema["payload"].dataType))
    column_stats = F.arrays_zip(
        F.lit([".".join(path) for path in leaf_types]).alias("column_path"),
        F.lit([data_type.simpleString() for data_type in leaf_types.values()]).alias(
            "data_type"
        ),
        "n_filled",
    )
    counts = df.groupBy("topic").agg(
        F.count("*").alias("n_rows"),
        F.count("rescued_bytes").alias("n_rescued"),
        F.array([F.count(".".join(map(quoted, path))) for path in leaf_types]).alias(
            "n_filled"
        ),
    )
    return counts.select("topic", "n_rows", "n_rescued", F.inline(column_stats))


def _iter_leaf_fields(
    path: tuple[str, ...], data_type: DataType
) -> Iterator[tuple[tuple[str, ...], DataType]]:
    if isinstance(data_type, StructType):
        for struct_field in data_type:
            yield from _iter_leaf_fields(
                (*path, struct_field.name), struct_field.dataType
            )
    else:
        yield path, data_type
