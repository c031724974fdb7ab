"""WARC archives and fixity audits of their replicas by Merkle trees.

An archive is a folder of compressed WARC files and an index of where each record lies. An
audit hashes the stored bytes of every record, then joins the hashes of 16 neighbours at a
time, in order of offset, up to one root per replica. Equal roots prove equal replicas.
Otherwise only the children of differing nodes are compared, down to the damaged records.
"""

from __future__ import annotations

import gzip
import hashlib
import uuid
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lottoflow.session import folder_exists, saved

FAN_OUT = 16
FILE_BYTES = 32 << 20
_WRITTEN = "file string, number long, offset long, length long, page_id long"


def warc_record(page: int | None, url: str | None, html: str | None, date: str) -> bytes:
    """One ``resource`` record as a gzip member of its own."""
    body = (html or "").encode()
    name = uuid.uuid5(uuid.NAMESPACE_URL, f"{page} {url}")
    head = (
        "WARC/1.1\r\nWARC-Type: resource\r\n"
        f"WARC-Record-ID: <urn:uuid:{name}>\r\nWARC-Date: {date}\r\n"
        f"WARC-Target-URI: {url or f'urn:uuid:{name}'}\r\n"
        f"WARC-Block-Digest: sha256:{hashlib.sha256(body).hexdigest()}\r\n"
        f"Content-Type: text/html; charset=utf-8\r\nContent-Length: {len(body)}\r\n\r\n"
    )
    return gzip.compress(head.encode() + body + b"\r\n\r\n", compresslevel=3, mtime=0)


def _write(batches: Iterator[pa.RecordBatch], folder: str, date: str) -> Iterator[pa.RecordBatch]:
    store, root = fs.FileSystem.from_uri(folder)
    store.create_dir(root)
    rows, out, at = [], None, 0
    for batch in batches:
        for page, url, html in zip(*(column for column in batch.columns)):
            if out is None:
                name, at = f"{uuid.uuid4().hex}.warc.gz", 0
                out = store.open_output_stream(f"{root}/{name}", compression=None)
            record = warc_record(page.as_py(), url.as_py(), html.as_py(), date)
            out.write(record)
            rows.append({"file": name, "number": len(rows), "offset": at, "length": len(record), "page_id": page.as_py()})
            at += len(record)
            if at >= FILE_BYTES:
                out.close()
                yield pa.RecordBatch.from_pylist(rows)
                rows, out = [], None
    if out is not None:
        out.close()
        yield pa.RecordBatch.from_pylist(rows)


def write_archive(pages: DataFrame, folder: str, date: str) -> DataFrame:
    """Write ``page_id``, ``url`` and ``html`` as WARC files; return the index of the records.

    ``folder`` is a URI or path that all executors can write to. A NULL page is an empty
    record. The index has ``file``, ``offset`` and ``length`` of each record, its ``page_id``,
    and its ``place`` and ``start`` among all records and bytes of the archive, with files in
    order of name. Files that the index does not name come from tasks that were run again.
    """
    uri = folder if "://" in folder else f"file://{folder}"
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", "html")
    written = saved(rows.mapInArrow(partial(_write, folder=uri, date=date), _WRITTEN), "warc_records")
    before = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    files = written.groupBy("file").agg(F.count("*").alias("records"), F.sum("length").alias("bytes"))
    files = files.select(
        "file",
        F.coalesce(F.sum("records").over(before), F.lit(0)).alias("records"),
        F.coalesce(F.sum("bytes").over(before), F.lit(0)).alias("bytes"),
    )
    placed = written.join(files, "file").select(
        (F.col("records") + F.col("number")).alias("place"), (F.col("bytes") + F.col("offset")).alias("start"),
        "file", "offset", "length", "page_id",
    )
    return saved(placed, "warc_index")


def _hash(batches: Iterator[pa.RecordBatch], folder: str) -> Iterator[pa.RecordBatch]:
    store, root = fs.FileSystem.from_uri(folder)
    name, data, size = None, None, 0
    for batch in batches:
        hashes = []
        for file, offset, length in zip(*(batch.column(n).to_pylist() for n in ("file", "offset", "length"))):
            if file != name:
                info = store.get_file_info(f"{root}/{file}")
                name, size = file, info.size if info.type == fs.FileType.File else 0
                data = store.open_input_file(f"{root}/{file}") if size else None
            whole = offset + length <= size
            hashes.append(hashlib.sha256(data.read_at(length, offset)).hexdigest() if whole else None)
        columns = [batch.column("place"), batch.column("start"), pa.array(hashes, pa.string())]
        yield pa.RecordBatch.from_arrays(columns, names=["place", "start", "hash"])


def merkle_tree(index: DataFrame, folder: str) -> list[DataFrame]:
    """Hash a replica in ``folder``: the levels of its tree, records first and the root last.

    A node has its ``place`` on its level, the first offset that it covers (``start``) and
    its ``hash``. A record that the replica does not hold in full has a NULL hash.
    """
    uri = folder if "://" in folder else f"file://{folder}"
    dealt = index.select("file", "offset", "length", "place", "start").repartition("file")
    leaves = dealt.sortWithinPartitions("file", "offset").mapInArrow(
        partial(_hash, folder=uri), "place long, start long, hash string"
    )
    levels = [saved(leaves, "warc_tree")]
    while (levels[-1].agg(F.max("place")).first()[0] or 0) > 0:
        children = F.array_sort(F.collect_list(F.struct("place", F.coalesce("hash", F.lit("-")).alias("hash"))))
        above = levels[-1].groupBy(F.floor(F.col("place") / FAN_OUT).alias("place"))
        above = above.agg(F.min("start").alias("start"), F.sha2(F.array_join(children["hash"], " "), 256).alias("hash"))
        levels.append(saved(above, "warc_tree"))
    return levels


def damaged_records(index: DataFrame, first: list[DataFrame], second: list[DataFrame]) -> DataFrame:
    """The records of ``index`` that differ between two replicas, found from their trees.

    Adds ``missing_in_first`` and ``missing_in_second``: whether a replica does not hold the
    record in full. Equal roots end the comparison at once, with no rows.
    """
    differing = None
    for a, b in zip(reversed(first), reversed(second)):
        a = a.select("place", F.col("hash").alias("one"))
        if differing is not None:
            a = a.join(differing, F.floor(F.col("place") / FAN_OUT) == differing["node"], "left_semi")
        pairs = a.join(b.select("place", F.col("hash").alias("two")), "place")
        pairs = saved(pairs.where(~F.col("one").eqNullSafe(F.col("two"))), "warc_differing")
        differing = pairs.select(F.col("place").alias("node"))
        if pairs.isEmpty():
            break
    flags = pairs.select(
        "place", F.col("one").isNull().alias("missing_in_first"), F.col("two").isNull().alias("missing_in_second")
    )
    return index.join(flags, "place")


def stray_bytes(index: DataFrame, folder: str) -> DataFrame:
    """What a replica holds beyond the records of ``index``, which no tree covers.

    One row per file with bytes after its last record, or that the index does not name at
    all: ``file``, the ``offset`` where they begin and their ``length``. Only names and
    sizes are read. In the archive as written, unnamed files come from tasks that were run
    again; a replica should have none.
    """
    uri, spark = folder if "://" in folder else f"file://{folder}", index.sparkSession
    if not folder_exists(spark, uri):  # nothing was ever written
        return spark.createDataFrame([], "file string, offset long, length long")
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(uri)
    files = files.select(F.element_at(F.split("path", "/"), -1).alias("file"), F.col("length").alias("size"))
    ends = index.groupBy("file").agg(F.max(F.col("offset") + F.col("length")).alias("end"))
    held = files.join(ends, "file", "left").withColumn("offset", F.coalesce("end", F.lit(0)))
    return held.where("size > offset").select("file", "offset", (F.col("size") - F.col("offset")).alias("length"))
