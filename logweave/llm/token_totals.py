"""Token counts per source, language and tokenizer, kept up to date by signed changes.

A table of totals is a folder.  Each batch of new, revised and deleted documents adds signed rows
for the documents it changes, and the sums of those rows per group; nothing written earlier is
read again but the changed documents' own rows.  A batch counts from the moment its name is
committed, in one atomic step, so a batch that is repeated or was cut short changes nothing.
"""

from __future__ import annotations

import base64
import hashlib
import os
import uuid
from collections.abc import Iterator

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logweave.config import run_dir
from logweave.llm.tables import keep, read_corpus
from logweave.llm.words import utf8
from logweave.store.files import exists

VOCABULARY = "byte_bpe_50k.tiktoken"

# How texts are split before byte pairs are merged; it belongs to the vocabulary.
PATTERN = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")

_GROUP = ["source", "lang", "tokenizer"]


def count_tokens(docs: DataFrame, vocabulary: str, text_column: str = "text",
                 tokens_column: str = "n_tokens", pattern: str = PATTERN) -> tuple[DataFrame, str]:
    """``docs`` with each whole text's number of tokens, and the tokenizer's version.

    ``vocabulary`` is the path of a rank file on the submitting machine.  The version is its name
    with the start of its SHA-256, so a changed file is another version.  A NULL text has 0 tokens.
    """
    with open(vocabulary, "rb") as file:
        content = file.read()
    name = os.path.basename(vocabulary).rsplit(".", 1)[0]
    version = f"{name}@{hashlib.sha256(content).hexdigest()[:12]}"
    shared = docs.sparkSession.sparkContext.broadcast(content)
    schema = T.StructType([*docs.schema.fields, T.StructField(tokens_column, T.LongType())])
    at = docs.columns.index(text_column)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, shared.value.splitlines())}
        encode = tiktoken.Encoding(name, pat_str=pattern, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
        for batch in batches:
            counts = [len(encode(x.decode(errors="replace"))) for x in utf8(batch.column(at))]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(counts, pa.int64())], names=schema.names)

    return docs.mapInArrow(count, schema), version


def _committed(spark: SparkSession, path: str, kind: str) -> DataFrame | None:
    """Rows of ``kind`` that committed batches wrote, or None before the first batch."""
    if not exists(spark, f"{path}/commits"):
        return None
    attempts = spark.read.text(f"{path}/commits").select(F.col("value").alias("attempt"))
    return spark.read.parquet(f"{path}/{kind}").join(attempts, "attempt", "left_semi")


def _commit(spark: SparkSession, path: str, attempt: str) -> bool:
    """Create the file ``path`` that names ``attempt``; False if it is there already."""
    jvm = spark.sparkContext._jvm
    target = jvm.org.apache.hadoop.fs.Path(path)
    files = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    files.mkdirs(target.getParent())
    ready = target.suffix(f".{attempt}")
    ready = jvm.org.apache.hadoop.fs.Path(ready.getParent(), f"_{ready.getName()}")
    stream = files.create(ready, False)
    stream.write(bytearray(attempt.encode()))
    stream.close()
    won = not files.exists(target) and files.rename(ready, target)
    if not won:
        files.delete(ready, False)
    return bool(won)


def apply_batch(spark: SparkSession, path: str, batch: str, changes: DataFrame, tokenizer: str) -> bool:
    """Add a batch of changes to the totals at ``path``; False if that batch is already in.

    ``changes`` has doc_id, source, lang and n_tokens, the document's present number of tokens, or
    NULL if it was deleted.  A document not seen before is an insert; for any other, what it
    added earlier under this tokenizer is taken back first, also from another source or language.
    Of several rows for one document in a batch, that with most tokens counts.  A row without
    doc_id is always an insert and can't be changed later.
    """
    name = hashlib.sha256(batch.encode()).hexdigest()
    if exists(spark, f"{path}/commits/{name}"):
        return False
    attempt = uuid.uuid4().hex
    columns = ["doc_id", "source", "lang", "n_tokens"]
    named = (changes.where("doc_id is not null").groupBy("doc_id")
             .agg(F.max(F.struct("n_tokens", "source", "lang")).alias("last")).select("doc_id", "last.*"))
    now = named.select(columns).union(changes.where("doc_id is null").select(columns)).where("n_tokens is not null")
    signed = now.select("doc_id", "source", "lang", F.lit(tokenizer).alias("tokenizer"),
                        F.lit(1).cast("long").alias("documents"), F.col("n_tokens").alias("tokens"))
    before = _committed(spark, path, "documents")
    if before is not None:
        earlier = before.where(F.col("tokenizer") == tokenizer).join(named.select("doc_id"), "doc_id", "left_semi")
        taken_back = earlier.withColumns({c: -F.col(c) for c in ("documents", "tokens")})
        nameless = signed.where("doc_id is null")
        signed = (signed.where("doc_id is not null").unionByName(taken_back.select(signed.columns))
                  .groupBy("doc_id", *_GROUP).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
                  .where("documents != 0 or tokens != 0").unionByName(nameless))
    signed.write.parquet(f"{path}/documents/attempt={attempt}")
    written = spark.read.schema(signed.schema).parquet(f"{path}/documents/attempt={attempt}")
    (written.groupBy(*_GROUP).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
     .coalesce(1).write.parquet(f"{path}/totals/attempt={attempt}"))
    return _commit(spark, f"{path}/commits/{name}", attempt)


def read_totals(spark: SparkSession, path: str) -> DataFrame:
    """(source, lang, tokenizer, documents, tokens) over all committed batches."""
    return (_committed(spark, path, "totals").groupBy(*_GROUP)
            .agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens")).where("documents != 0"))


def document_token_totals(spark: SparkSession, root: str, vocabulary: str | None = None) -> DataFrame:
    """Tokens of all documents per source, language and tokenizer version.

    ``vocabulary`` defaults to the byte-level vocabulary in the folder that TOKENIZER_DIR names.
    """
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    docs = read_corpus(spark, root, "documents").select("doc_id", "source", "lang", "text")
    counted, tokenizer = count_tokens(docs, vocabulary)
    path = run_dir(spark, "token-totals")
    apply_batch(spark, path, "documents", keep(counted.drop("text"), "token-counts"), tokenizer)
    return read_totals(spark, path)
