"""Extract page text from PDF files in bulk, with table cells delimited by ``|``.

The caller supplies the decoder: a function that takes a file's bytes and returns the text of each
page, using whichever PDF library is installed on the executors.
"""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.sources.deliveries import ParseResult
from tillstar.sources.inputs import file_id
from tillstar.sources.storage import materialize

Decoder = Callable[[bytes], list[str]]


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Read the PDF files in a folder as ``doc_id``, ``path`` and ``content`` columns."""
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.[pP][dD][fF]")
        .load(path)
    )
    return files.select(file_id().alias("doc_id"), "path", "content")


def extract_pages(documents: DataFrame, decode: Decoder) -> ParseResult:
    """Return the pages (``doc_id``, ``page_no``, ``page_text``) and the documents that failed.

    Each document is decoded once, on an executor. Page numbers start at 1, or at the optional
    ``first_page`` column for documents that are chunks of a longer one.
    """

    def try_decode(content: bytes) -> tuple[list[str] | None, str | None]:
        try:
            return decode(content), None
        except Exception as error:
            return None, f"{type(error).__name__}: {error}"

    @F.pandas_udf("pages array<string>, error string")
    def decode_batch(contents: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(map(try_decode, contents), columns=["pages", "error"])

    metadata_columns = [column for column in documents.columns if column != "content"]
    decoded = materialize(
        documents.select(*metadata_columns, decode_batch("content").alias("decoded"))
    )
    first_page = F.col("first_page") if "first_page" in metadata_columns else F.lit(1)
    pages = decoded.select(
        "*", F.posexplode("decoded.pages").alias("position", "page_text")
    )
    return ParseResult(
        pages.select(
            "doc_id", (first_page + F.col("position")).alias("page_no"), "page_text"
        ),
        decoded.select(*metadata_columns, "decoded.error").where(F.isnotnull("error")),
    )
