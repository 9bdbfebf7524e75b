"""Read and write the fleets' raw text files as DataFrames of lines.

Callers may pass a manifest with each file's fleet and kind. Otherwise, both are inferred from the file names:
``train_<fleet>.txt``, ``test_<fleet>.txt`` and ``RUL_<fleet>.txt``, at any depth and optionally compressed. The
fleet ID may have an alphabetic prefix, as in ``train_north007.txt.gz``. A very large file may be split into numbered
segments, laid out as ``file=<file name>/segment=<n>/<any name>``.

Spark splits large files across tasks. ``line_no`` is a sort key that preserves line order without collecting the file.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from urllib.parse import unquote, urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.readwriter import DataFrameReader
from pyspark.sql.streaming import DataStreamReader

from wearwatch.functions.values import comma_separated, literal
from wearwatch.session import task_count
from wearwatch.sources.storage import absolute_path
from wearwatch.sources.tables import create_local_df

TELEMETRY_KINDS = ("train", "test")
LABEL_KINDS = ("labels",)
LINES_PER_SEGMENT = 200_000
FILE_SCHEMA = "path string, fleet_id bigint, kind string"
# A file manifest: each entry has a ``path`` relative to the folder, a ``fleet_id`` and a ``kind``.
Listing = Sequence[Mapping]

_SEGMENT_SCHEMA = f"{FILE_SCHEMA}, uri string, segment bigint"
_BYTE_ORDER_MARK = literal("\ufeff")
# The first pattern captures the kind and fleet ID from a file name; the second captures the segment number.
_FILE_NAME_PATTERN = (
    r"(?:^|[/=])(train|test|RUL|rul)_[A-Za-z]*(-?[0-9]+)\.txt(?:\.gz|\.bz2)?$"
)
_SEGMENT_PATTERN = r"/segment=(-?[0-9]+)/[^/]+$"


class DeliveryError(ValueError):
    """Raised when the input files cannot be loaded without data loss or ambiguity."""

    @classmethod
    def clash(cls, path: str, other: str, fleet_id: int, kind: str) -> DeliveryError:
        return cls(
            f"Both {path} and {other} claim to be the {kind} file of fleet {fleet_id}."
        )


@dataclass(frozen=True)
class Delivery:
    """File index of an input folder: the segments to load (``pieces``) and the skipped paths (``unlisted``).

    Like Spark's own file listings, it is held on the driver.
    """

    spark: SparkSession
    pieces: list[dict]
    unlisted: list[str]

    @classmethod
    def survey(
        cls, spark: SparkSession, folder: str, listing: Listing | None = None
    ) -> Delivery:
        """Discover the files in ``folder``. Raise if a listed file is missing or two files share a fleet and kind."""
        root = absolute_path(spark, folder) + "/"
        uris = spark.read.text(
            _escape_glob(folder), recursiveFileLookup=True
        ).inputFiles()
        segments = [_parse_segment(uri, root) for uri in sorted(uris)]
        paths = {segment["path"] for segment in segments}
        metadata_by_path = _validate_listing(
            (
                list(filter(None, map(_parse_file_name, sorted(paths))))
                if listing is None
                else listing
            ),
            paths,
        )
        listed_segments = [
            segment | metadata_by_path[segment["path"]]
            for segment in segments
            if segment["path"] in metadata_by_path
        ]
        return cls(spark, listed_segments, sorted(paths - metadata_by_path.keys()))

    def files(self) -> DataFrame:
        """Return each file's ``path`` and ``status``, plus the fleet and kind for loaded files."""
        loaded = {
            segment["path"]: segment | {"status": "loaded"} for segment in self.pieces
        }
        unlisted = [{"path": path, "status": "unlisted"} for path in self.unlisted]
        return create_local_df(
            self.spark, [*loaded.values(), *unlisted], f"{FILE_SCHEMA}, status string"
        )

    def lines(self, kinds: Sequence[str]) -> DataFrame:
        """Read lines from files of the given kinds. No other files are opened."""
        segments = [segment for segment in self.pieces if segment["kind"] in kinds]
        lines_df = scan_lines(
            self.spark.read,
            [_escape_glob(unquote(segment["uri"])) for segment in segments],
        )
        segments_df = create_local_df(self.spark, segments, _SEGMENT_SCHEMA)
        return with_line_numbers(lines_df, segments_df)


def _parse_segment(uri: str, root: str) -> dict:
    """Parse a physical file's URI into its logical file ``path`` and ``segment`` number (0 if unsegmented)."""
    path, *segment_parts = re.split(
        _SEGMENT_PATTERN, unquote(urlsplit(uri).path).removeprefix(root)
    )
    return {
        "uri": re.sub("^([^/]+:)///", r"\1/", uri),
        "path": path,
        "segment": int(segment_parts[0]) if segment_parts else 0,
    }


def _parse_file_name(path: str) -> dict | None:
    if match := re.search(_FILE_NAME_PATTERN, path):
        return {
            "path": path,
            "fleet_id": int(match[2]),
            "kind": match[1] if match[1] in TELEMETRY_KINDS else "labels",
        }
    return None


def _validate_listing(listing: Listing, existing_paths: set[str]) -> dict[str, dict]:
    metadata_by_path, path_by_key = {}, {}
    for entry in listing:
        path = entry["path"]
        fleet_id = entry["fleet_id"]
        kind = entry["kind"]
        if fleet_id is None or kind not in TELEMETRY_KINDS + LABEL_KINDS:
            raise DeliveryError(
                f"{path} needs a fleet_id and one of the kinds {TELEMETRY_KINDS + LABEL_KINDS}."
            )
        if path not in existing_paths:
            raise DeliveryError(
                f"The listed file {path} is absent, or hidden by a leading dot or underscore."
            )
        if path in metadata_by_path:
            raise DeliveryError(f"{path} is listed twice.")
        if (other_path := path_by_key.setdefault((fleet_id, kind), path)) != path:
            raise DeliveryError.clash(other_path, path, fleet_id, kind)
        metadata_by_path[path] = {"fleet_id": fleet_id, "kind": kind}
    return metadata_by_path


def _escape_glob(path: str) -> str:
    return re.sub(r"[\\{}\[\]*?]", r"\\\g<0>", path)


def scan_lines(
    reader: DataFrameReader | DataStreamReader, location: str | list[str]
) -> DataFrame:
    """Read text lines with their source URI and split offset, as a batch or streaming DataFrame."""
    lines_df = (
        reader.schema("line_text string")
        .options(lineSep="\n", recursiveFileLookup=True)
        .text(location)
    )
    return lines_df.selectExpr(
        "_metadata.file_path AS uri",
        "_metadata.file_block_start AS split_start",
        "line_text",
    )


def with_line_numbers(lines_df: DataFrame, segments_df: DataFrame) -> DataFrame:
    """Join file metadata on ``uri`` and add a ``line_no`` sort key. ``lines_df`` must come directly from a scan.

    A task reads its input split sequentially, even on retry, so a monotonically increasing ID
    orders the lines within a split, and the split offset orders the splits.
    """
    numbered_df = lines_df.selectExpr(
        "*", "monotonically_increasing_id() AS in_split"
    ).join(segments_df, "uri")
    line_no_expr = "struct(segment, split_start, in_split) AS line_no"
    return numbered_df.selectExpr(
        "path", "fleet_id", "kind = 'test' AS is_test", line_no_expr, "line_text"
    )


def classify_segments_by_name(lines_df: DataFrame, folder: str) -> DataFrame:
    """Return segment metadata for a batch from ``scan_lines``, with a null fleet and kind for unrecognised file names."""
    root = absolute_path(lines_df.sparkSession, folder) + "/"
    segments = [
        _parse_segment(row.uri, root)
        for row in lines_df.select("uri").distinct().collect()
    ]
    classified_segments = [
        segment | (_parse_file_name(segment["path"]) or {}) for segment in segments
    ]
    return create_local_df(lines_df.sparkSession, classified_segments, _SEGMENT_SCHEMA)


def write_lines(
    archive: DataFrame, folder: str, partition_by: Sequence[str], **options: str
) -> None:
    """Append lines to ``folder``, partitioned by ``partition_by``, with one text file per partition."""
    # Adaptive query execution sizes partitions by bytes, so a single task would otherwise write all the small files.
    repartitioned_df = archive.repartition(
        task_count(archive.sparkSession, archive.count(), least_rows=1), *partition_by
    )
    # Spark strips a file's leading byte order mark on read, so duplicate it if it is part of the archived text.
    is_first_line = f"row_number() OVER (PARTITION BY {comma_separated(partition_by)} ORDER BY line_no) = 1"
    text_expr = f"IF({is_first_line} AND startswith(line_text, {_BYTE_ORDER_MARK}), concat({_BYTE_ORDER_MARK}, line_text), line_text)"
    lines_df = repartitioned_df.selectExpr(
        *partition_by, "line_no", f"{text_expr} AS line_text"
    )
    writer = (
        lines_df.sortWithinPartitions(*partition_by, "line_no")
        .drop("line_no")
        .write.mode("append")
    )
    writer.partitionBy(*partition_by).options(maxRecordsPerFile=0, **options).text(
        folder, lineSep="\n"
    )


def restore_files(archive: DataFrame, folder: str) -> None:
    """Reconstruct the original text files from a table of archived lines and append them to ``folder``.

    A table with an ``is_test`` column produces telemetry files; one without it produces label files.
    """
    kind_expr = (
        "IF(is_test, 'test', 'train')" if "is_test" in archive.columns else "'RUL'"
    )
    file_name_expr = f"concat({kind_expr}, '_', fleet_id, '.txt')"
    segmented_df = archive.selectExpr(
        "*", f"{file_name_expr} AS file", f"line_no DIV {LINES_PER_SEGMENT} AS segment"
    )
    write_lines(segmented_df, folder, ["file", "segment"])
