"""Reader for CSV price exports as their publishers offer them for download."""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

# The two header layouts; a file uses one of them or both.
CELLS = [
    "date", "mp_year", "mp_month", "cm_name", "cmName", "mkt_name", "mktName",
    "um_name", "umName", "cur_name", "currName", "mp_price", "price",
]
# Columns read from each file. Exports have about 20.
WIDTH = 100


def plain_path(spark: SparkSession, path: str) -> str:
    """A path as Spark reports it for the files it reads, without scheme and host."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(p).toUri().getRawPath().rstrip("/")


def urls_of(file: str, urls: dict[str, list[str]]) -> list[str]:
    """URLs of the downloads, by plain path, that are this file or a folder around it."""
    parts = re.sub(r"^[A-Za-z][\w+.-]*:(//[^/]*)?", "", file).split("/")
    return [url for n in range(1, len(parts) + 1) for url in urls.get("/".join(parts[:n]), [])]


def read_price_files(spark: SparkSession, files: dict[str, str]) -> DataFrame:
    """Cells of headed UTF-8 CSV files, with or without a byte order mark.

    ``files`` maps the URL that the catalogue names to the path of its download, a
    file or a folder that holds one. Returns source_url, line_no (the record's
    place in its file, from 1 after the header) and one string column for each
    known heading: NULL where the file lacks it, else the text as it stands, which
    may be empty or hold line breaks (\\n in files whose lines end in \\r\\n). Other
    columns are not read. Files without a known heading give no rows.

    Every file is read once and by one task, since its texts may hold line breaks.
    The first record that a task meets in a file names the columns of the others.
    """
    schema = "source_url string, line_no long, " + ", ".join(f"{c} string" for c in CELLS)
    if not files:
        return spark.createDataFrame([], schema)
    urls: dict[str, list[str]] = {}
    for url, path in files.items():
        urls.setdefault(plain_path(spark, path), []).append(url)

    def named(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file, sources, places, read = None, [], {}, 0
        for batch in batches:
            runs, start = pc.run_end_encode(batch.column(0)), 0
            for path, end in zip(runs.values.to_pylist(), runs.run_ends.to_pylist()):
                if path != file:
                    header = [column[start].as_py() for column in batch.columns[1:]]
                    file, sources, read = path, urls_of(path, urls), 0
                    places = {c: header.index(c) + 1 for c in CELLS if c in header}
                    start += 1
                rows = batch.slice(start, end - start)
                numbers = pa.array(range(read + 1, read + len(rows) + 1), pa.int64())
                cells = [rows.column(places[c]).fill_null("") if c in places else pa.nulls(len(rows), pa.string()) for c in CELLS]
                for url in sources if places else []:
                    yield pa.RecordBatch.from_arrays([pa.repeat(url, len(rows)), numbers, *cells], ["source_url", "line_no", *CELLS])
                read, start = read + len(rows), end

    columns = [f"c{i}" for i in range(WIDTH)]
    # The last column is never read: only if Spark picks columns does it take shorter records without raising an error for each.
    reader = spark.read.schema(", ".join(f"{c} string" for c in [*columns, "rest"])).option("columnPruning", True)
    options = {"header": False, "multiLine": True, "encoding": "UTF-8", "quote": '"', "escape": '"', "maxCharsPerColumn": -1}
    records = reader.options(**options).csv(list(dict.fromkeys(files.values())))
    return records.select("_metadata.file_path", *columns).mapInArrow(named, schema)
