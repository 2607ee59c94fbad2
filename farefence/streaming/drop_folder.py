"""Watch a drop folder and price each incoming daily file independently.

A *delivery* is a CSV file, or a directory of CSV part files, moved into the inbox once fully
written. It is named ``<drop id>__<file name>``, with path-unsafe characters percent-encoded; an ID
is generated if the name has none. Deliveries that arrive together are priced in a single query
plan, grouped by drop ID.

Columns are read by position as strings, so each file can have its own header and column count.
"""

import re
import time
from datetime import UTC, datetime
from functools import partial
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    current_timestamp,
    lit,
    monotonically_increasing_id,
    replace,
    substring_index,
    url_decode,
)

from farefence.analyses import file_accounts
from farefence.config import DEFAULTS, PricingConfig
from farefence.operators.ordering import rank_within_groups
from farefence.operators.skew import find_hot_keys, join_lookup
from farefence.schema import LISTING_TITLES, STAGE_INPUTS
from farefence.session import unsorted_writes
from farefence.sources.files import (
    number_in_file_order,
    read_header,
    with_file_position,
)
from farefence.sources.filesystem import FileSystem
from farefence.sources.literals import create_literal_df
from farefence.sources.outputs import CSV_DIALECT, OutputFolder
from farefence.sources.workspace import materialize, scratch_scope
from farefence.stages import urgency
from farefence.stages.ingest import DEFECT_COLUMNS, coerce_types, validate_listings
from farefence.streaming.base import UNLIMITED_FILE_AGE_OPTIONS

_DELIVERY_NAME_PATTERN = r"(-?\d+)__(.*)"
_IN_PROGRESS_PATH = "_archive/in_progress"
_INPUT_TITLES = {
    "listing_id": "listing_id",
    **{name: LISTING_TITLES[name] for name in STAGE_INPUTS},
}
# Validation and the row counts both need ``DEFECT_COLUMNS``, so those are cast up front.
_UNTYPED_COLUMNS = [name for name in STAGE_INPUTS if name not in DEFECT_COLUMNS]
_FILE_SCHEMA = "drop_id bigint, file_name string"
_MISSING_COLUMNS_SCHEMA = "missing_columns array<string>"


def _schema(column_types: dict[str, str]) -> str:
    return ", ".join(
        [
            _FILE_SCHEMA,
            *(f"{name} {data_type}" for name, data_type in column_types.items()),
        ]
    )


class _Delivery(NamedTuple):
    """Delivery metadata, including the header of each part file that has one."""

    drop_id: int
    file_name: str
    headers: dict[str, list[str]]

    @property
    def missing(self) -> list[str]:
        headers = self.headers.values() or [[]]
        return sorted(
            t for t in LISTING_TITLES.values() if any(t not in h for h in headers)
        )


class DropFolder:
    """Writes each delivery's final table, executive summary, row counts, log and completion notice.

    Each CSV file is read by a single task, so very large deliveries should be split into part files.
    Alternatively, if no field contains a newline, disable ``multi_line`` to make files splittable.
    """

    def __init__(
        self,
        inbox: str,
        folder: OutputFolder,
        config: PricingConfig = DEFAULTS,
        multi_line: bool = True,
    ) -> None:
        self._inbox = inbox
        self._in_progress = f"{inbox}/{_IN_PROGRESS_PATH}"
        self._multi_line = multi_line
        self._folder = folder
        self._spark = folder.spark
        self._config = config
        self._files = FileSystem(folder.spark, inbox)
        partition_col = col("drop_id")
        self.final = folder.partitioned(
            "final_output", _schema(urgency.FINAL_FIELDS), partition_col
        )
        self.summaries = folder.partitioned(
            "executive_summary", _schema(urgency.SUMMARY_FIELDS)
        )
        self.accounts = folder.partitioned(
            "file_accounts", _schema(file_accounts.FIELDS)
        )
        notice_schema = f"{_FILE_SCHEMA}, outcome string, {_MISSING_COLUMNS_SCHEMA}, finished_at timestamp"
        self.notices = folder.partitioned("completion_notices", notice_schema)

    def catch_up(self) -> None:
        """Process pending deliveries and move them to the inbox's ``_archive`` directory."""
        # Recover any interrupted run first. The stream only reads claimed files, so its schema
        # accounts for the width of every header it encounters.
        self._process_claimed()
        for name in self._files.names_in(self._inbox):
            claimed_name = (
                name
                if re.fullmatch(_DELIVERY_NAME_PATTERN, name)
                else f"{time.time_ns()}__{name}"
            )
            self._files.move(
                f"{self._inbox}/{name}", f"{self._in_progress}/{claimed_name}"
            )
        self._process_claimed()

    def _process_claimed(self) -> None:
        claimed_names = self._files.names_in(self._in_progress)
        if not claimed_names:
            return
        deliveries = self._read_headers(claimed_names)
        headers = (
            header for delivery in deliveries for header in delivery.headers.values()
        )
        max_columns = max(map(len, headers), default=1)
        schema = ", ".join(f"field_{index} string" for index in range(max_columns))
        reader = self._spark.readStream.schema(schema).options(
            **CSV_DIALECT, **UNLIMITED_FILE_AGE_OPTIONS
        )
        raw_df = reader.csv(f"{self._in_progress}/*", multiLine=self._multi_line)
        (
            with_file_position(raw_df)
            .select(array(*raw_df.columns).alias("fields"), "_file", "_block")
            .writeStream.foreachBatch(partial(self._apply_batch, deliveries))
            .trigger(availableNow=True)
            .start(checkpointLocation=self._folder.path_of("checkpoint"))
            .awaitTermination()
        )
        # Deliveries still without a completion notice had no usable records, so no batch reported them.
        with scratch_scope(self._spark):
            if without_records := self._unfinished(deliveries):
                self._finish(self._describe(without_records), self.final.read([]))
        # Archive last, because a replayed batch must still be able to read its input files.
        archive_dir = f"{self._inbox}/_archive/{datetime.now(UTC):%Y-%m-%dT%H%M%S.%f}"
        for name in claimed_names:
            self._files.move(f"{self._in_progress}/{name}", f"{archive_dir}/{name}")

    def _read_headers(self, names: list[str]) -> list[_Delivery]:
        deliveries = {}
        for name in names:
            drop_id, file_name = name.split("__", 1)
            new_delivery = _Delivery(int(drop_id), unquote(file_name), {})
            headers = deliveries.setdefault(new_delivery.drop_id, new_delivery).headers
            path, parts = f"{self._in_progress}/{name}", [name]
            if self._files.is_folder(path):
                parts = [f"{name}/{part}" for part in self._files.names_in(path)]
            for part in parts:
                if header := read_header(self._files, f"{self._in_progress}/{part}"):
                    headers[part] = header
        return list(deliveries.values())

    def _unfinished(self, deliveries: list[_Delivery]) -> list[_Delivery]:
        notices_df = self.notices.read().filter(
            col("drop_id").isin([d.drop_id for d in deliveries])
        )
        completed_ids = {
            drop_id for (drop_id,) in notices_df.select("drop_id").collect()
        }
        return [
            delivery for delivery in deliveries if delivery.drop_id not in completed_ids
        ]

    def _describe(self, deliveries: list[_Delivery]) -> DataFrame:
        rows = [
            (delivery.drop_id, delivery.file_name, delivery.missing)
            for delivery in deliveries
        ]
        return create_literal_df(
            self._spark, rows, f"{_FILE_SCHEMA}, {_MISSING_COLUMNS_SCHEMA}"
        )

    def _apply_batch(
        self, deliveries: list[_Delivery], batch_df: DataFrame, _: int
    ) -> None:
        accepted = [
            delivery
            for delivery in self._unfinished(deliveries)
            if not delivery.missing
        ]
        if not accepted:
            return
        file_key, config = ["drop_id"], self._config
        with scratch_scope(self._spark):
            records, record_count = self._records(batch_df, accepted)
            validated, valid_count = self._validated(records, record_count)
            scored = urgency.score_listings(
                validated, config, file_key, ["file_name"], size=valid_count
            )
            scored = materialize(scored)
            sort_order = urgency.priority_order()
            hot_keys = find_hot_keys(scored, file_key)
            self.final.replace(
                rank_within_groups(
                    scored, file_key, sort_order, "priority_rank", hot_keys
                )
            )
            counts = file_accounts.count_rows(
                records, validated, scored, config, _UNTYPED_COLUMNS
            )
            self._finish(self._describe(accepted).join(counts, "drop_id"), scored)

    def _records(
        self, batch_df: DataFrame, deliveries: list[_Delivery]
    ) -> tuple[DataFrame, int]:
        """Extract the pricing input columns and return them with the record count.

        A missing ``listing_id`` defaults to the record's line number.
        """
        layouts = [
            (
                part,
                *delivery[:2],
                [_find_column_index(title, header) for title in _INPUT_TITLES.values()],
            )
            for delivery in deliveries
            for part, header in delivery.headers.items()
        ]
        layouts_df = create_literal_df(
            self._spark, layouts, f"part string, {_FILE_SCHEMA}, positions array<int>"
        )
        # Spark reports paths as URIs, where "+" is literal; escape it so it isn't decoded as a space.
        path = url_decode(replace("_file", lit("+"), lit("%2B")))
        raw_df = batch_df.withColumns(
            {
                "part": substring_index(path, f"/{_IN_PROGRESS_PATH}/", -1),
                "line": monotonically_increasing_id(),
            }
        )
        field_exprs = (
            f"get(fields, positions[{n}]) AS {name}"
            for n, name in enumerate(_INPUT_TITLES)
        )
        observation = Observation()
        records = materialize(
            join_lookup(raw_df, layouts_df, ["part"], spread_by=["line"])
            .selectExpr("drop_id", "file_name", "_file", "_block", "line", *field_exprs)
            .withColumn("listing_id", col("listing_id").try_cast("bigint"))
            .transform(coerce_types, DEFECT_COLUMNS)
            .observe(
                observation, count("*").alias("rows"), count("listing_id").alias("ids")
            )
        )
        counts = observation.get
        if counts["ids"] < counts["rows"]:
            records = number_in_file_order(records, "line")
            records = records.withColumn("listing_id", coalesce("listing_id", "line"))
        return records.drop("_file", "_block", "line"), counts["rows"]

    def _validated(self, records: DataFrame, size: int) -> tuple[DataFrame, int]:
        """Validate and materialize each file's listings, and return them with the row count.

        Own listings get a separate partition, so scans that need only them can prune the rest.
        """
        observation = Observation()
        is_own = col("operator_name") == self._config.our_operator
        deduplicated = validate_listings(
            records,
            scope=["drop_id"],
            arranged=True,
            size=size,
            untyped=_UNTYPED_COLUMNS,
        )
        deduplicated = deduplicated.withColumn("ours", is_own).observe(
            observation, count("*").alias("rows")
        )
        with unsorted_writes(deduplicated.sparkSession):
            validated = materialize(deduplicated, partition_by="ours")
        return validated.drop("ours"), observation.get["rows"]

    def _finish(self, files_df: DataFrame, scored: DataFrame) -> None:
        """Write per-file reports. Completion notices go last; all earlier writes are idempotent."""
        file_stats = materialize(file_accounts.with_outcome(files_df))
        accepted = file_stats.filter("outcome <> 'refused'").select(
            "drop_id", "file_name"
        )
        listings = accepted.unionByName(scored, allowMissingColumns=True)
        summaries = listings.groupBy(*accepted.columns).agg(*urgency.summary_metrics())
        for table, df in ((self.summaries, summaries), (self.accounts, file_stats)):
            table.append(df.join(table.read(), "drop_id", "left_anti"))
        log_writer = (
            file_accounts.build_log_entries(file_stats)
            .write.partitionBy("drop_id")
            .mode("overwrite")
        )
        log_writer.options(**CSV_DIALECT, partitionOverwriteMode="dynamic")
        log_writer.csv(self._folder.path_of("ingestion_log.csv"))
        self.notices.append(file_stats.withColumn("finished_at", current_timestamp()))


def _find_column_index(title: str, header: list[str]) -> int:
    return header.index(title) if title in header else -1
