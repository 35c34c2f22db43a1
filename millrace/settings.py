"""Convert a settings mapping into job arguments.

A job's settings are its function's parameters, each parsed according to its type annotation:

* a ``DataFrame`` is given as a :class:`~millrace.sources.locations.Location` or a Parquet path;
* a table is given as a path, or as location fields if the job accepts any sink;
* a ``StructType`` is given as a DDL string, and a dataclass as a mapping of its fields;
* the fields of a :class:`~millrace.streaming.runner.Schedule` are top-level settings.
"""

import dataclasses
import inspect
from collections.abc import Callable, Mapping, Sequence
from types import UnionType
from typing import Any, get_args, get_origin

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DataType, StructType

from millrace.plans.log_upkeep import LogByTopic
from millrace.schemas import INPUT_TABLES
from millrace.sources.locations import Location
from millrace.sources.tables import FolderTable, ParquetTable, Sink
from millrace.sources.versioned import VersionedTable
from millrace.streaming.runner import Schedule

# Inputs that are read as static DataFrames, even in streaming jobs.
_STATIC_INPUTS = {"topic_routes"}
# Parameter types whose concrete table class is selected by a ``layout`` setting.
_GENERIC_TABLE_TYPES = (Sink, FolderTable, VersionedTable, LogByTopic)


class SettingsError(ValueError):
    """Raised when a job's name or settings are missing, unknown or of the wrong type."""


@dataclasses.dataclass(frozen=True)
class Job:
    """A library function plus the defaults that apply only when it is started from settings."""

    function: Callable[..., Any]
    # Table classes by ``layout`` name. The first entry is the default.
    layouts: Mapping[str, type[FolderTable]] = dataclasses.field(
        default_factory=lambda: {"plain": ParquetTable}
    )
    interval_seconds: float = Schedule.interval_seconds

    @property
    def summary(self) -> str:
        return inspect.getdoc(self.function).splitlines()[0]

    @property
    def is_streaming(self) -> bool:
        return "schedule" in inspect.signature(self.function).parameters

    def settings(self) -> dict[str, inspect.Parameter]:
        """Return the job's settings by name. Those without a default are required."""
        return _get_configurable_parameters(self.function) | (
            _get_configurable_parameters(Schedule) if self.is_streaming else {}
        )

    def check(self, settings: Mapping[str, Any]) -> None:
        """Recursively reject missing, unknown and mistyped settings, without a Spark session."""
        self._check(settings, self.settings(), prefix="")

    def start(self, spark: SparkSession, settings: Mapping[str, Any]) -> Any:
        """Validate the settings, convert them to arguments and call the job function."""
        self.check(settings)
        kwargs = {
            name: self._argument(spark, parameter, settings[name])
            for name, parameter in _get_configurable_parameters(self.function).items()
            if name in settings
        }
        if "spark" in inspect.signature(self.function).parameters:
            kwargs["spark"] = spark
        if self.is_streaming:
            schedule_kwargs = {
                name: settings[name]
                for name in _get_configurable_parameters(Schedule)
                if name in settings
            }
            kwargs["schedule"] = Schedule(
                **{"interval_seconds": self.interval_seconds} | schedule_kwargs
            )
        return self.function(**kwargs)

    def _check(
        self,
        settings: Mapping[str, Any],
        parameters: Mapping[str, inspect.Parameter],
        prefix: str,
    ) -> None:
        _validate_setting_names(settings, parameters, prefix)
        for name, setting in settings.items():
            setting_type = _get_setting_type(parameters[name])
            if (
                setting_type is DataFrame
                or _is_sink_type(setting_type)
                or dataclasses.is_dataclass(setting_type)
            ):
                fields = as_settings_dict(name, setting)
                resolved_type = (
                    self._layout(fields.pop("layout", None))
                    if setting_type in _GENERIC_TABLE_TYPES
                    else setting_type
                )
                constructor = (
                    Location if setting_type in (DataFrame, Sink) else resolved_type
                )
                self._check(
                    fields,
                    _get_configurable_parameters(constructor),
                    prefix=f"{prefix}{name}.",
                )
            elif not _matches_type(setting, setting_type):
                raise SettingsError(f"{prefix}{name} cannot be {setting!r}")

    def _argument(
        self, spark: SparkSession, parameter: inspect.Parameter, setting: Any
    ) -> Any:
        name = parameter.name
        setting_type = _get_setting_type(parameter)
        if setting_type is DataFrame:
            location = Location(**as_settings_dict(name, setting))
            is_stream = self.is_streaming and name not in _STATIC_INPUTS
            load = location.stream if is_stream else location.read
            return load(spark, INPUT_TABLES.get(name))
        if _is_sink_type(setting_type):
            fields = as_settings_dict(name, setting)
            table_cls = (
                self._layout(fields.pop("layout", None))
                if setting_type in _GENERIC_TABLE_TYPES
                else setting_type
            )
            return (
                Location(**fields).sink(spark, table_cls)
                if setting_type is Sink
                else table_cls(spark, **fields)
            )
        if setting_type is StructType:
            return DataType.fromDDL(setting)
        return (
            setting_type(**setting)
            if dataclasses.is_dataclass(setting_type)
            else setting
        )

    def _layout(self, name: str | None) -> type[FolderTable]:
        if name is None:
            return next(iter(self.layouts.values()))
        if name not in self.layouts:
            raise SettingsError(
                f"unknown layout {name!r}; choose from {', '.join(self.layouts)}"
            )
        return self.layouts[name]


def as_settings_dict(name: str, setting: Any) -> dict[str, Any]:
    """Normalize a nested setting to a dict. A plain string is shorthand for its ``path``."""
    if isinstance(setting, str):
        return {"path": setting}
    if not isinstance(setting, Mapping):
        raise SettingsError(
            f"{name} must be a path or a table of settings, not {setting!r}"
        )
    return dict(setting)


def is_required(setting: inspect.Parameter) -> bool:
    return setting.default is inspect.Parameter.empty


def _get_configurable_parameters(
    function: Callable[..., Any],
) -> dict[str, inspect.Parameter]:
    parameters = inspect.signature(function).parameters
    return {
        name: value
        for name, value in parameters.items()
        if name not in ("spark", "schedule")
    }


def _get_setting_type(setting: inspect.Parameter) -> Any:
    return DataFrame if setting.annotation == DataFrame | None else setting.annotation


def _is_sink_type(setting_type: Any) -> bool:
    return inspect.isclass(setting_type) and issubclass(setting_type, Sink)


def _matches_type(setting: Any, expected_type: Any) -> bool:
    if isinstance(expected_type, UnionType):
        return any(_matches_type(setting, member) for member in get_args(expected_type))
    # Exclude str from Sequence: passed in place of a list, it would be iterated by character.
    accepted_types = {Sequence: (list, tuple), float: (int, float), StructType: str}
    expected_type = get_origin(expected_type) or expected_type
    return isinstance(setting, accepted_types.get(expected_type, expected_type))


def _validate_setting_names(
    settings: Mapping[str, Any],
    parameters: Mapping[str, inspect.Parameter],
    prefix: str,
) -> None:
    errors = {
        "unknown": set(settings) - set(parameters),
        "missing": {
            name for name, setting in parameters.items() if is_required(setting)
        }
        - set(settings),
    }
    for error_type, names in errors.items():
        if names:
            formatted_names = ", ".join(prefix + name for name in sorted(names))
            raise SettingsError(f"{error_type} settings: {formatted_names}")
