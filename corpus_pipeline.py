"""From raw documents to token ids for training, one stage after the other.

Each stage takes the documents that the one before it kept, as
``stage(spark, docs, dataset_root)``. All but the last return the columns of the
documents table. An empty table passes through every stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetrisk.llm.byte_pairs import encode_documents, load_encoding
from fleetrisk.llm.languages import UNDETERMINED, fit_profiles, identify_languages
from fleetrisk.llm.mixing import mix_sources
from fleetrisk.llm.near_duplicates import near_duplicates
from fleetrisk.llm.secrets import mask_secrets, with_secrets
from fleetrisk.session import new_run_dir
from fleetrisk.sources.versions import storage

#: A long text contradicts its label when another language is closer by so much, of 2 at most.
CLEAR_LEAD = 0.2


def keep_known_languages(spark: SparkSession, docs: DataFrame, dataset_root: str) -> DataFrame:
    """Drop documents without letters and those whose text clearly contradicts their ``lang``.

    Short texts say less about their language, so theirs must be further from the
    label. A missing ``lang`` is filled in. Without any labelled text to learn
    from, all documents stay as they are.
    """
    languages, profiles = fit_profiles(docs)
    if not profiles.any():
        return docs
    found = identify_languages(docs, languages, profiles, kept=tuple(docs.columns), added=("_found", "_score", "_lead"), label="lang")
    contradicts = F.coalesce(F.col("_lead") > CLEAR_LEAD + 1 / F.sqrt(F.length("text")), F.lit(False))
    return found.where((F.col("_found") != UNDETERMINED) & ~contradicts).withColumn("lang", F.coalesce("lang", "_found")).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, dataset_root: str) -> DataFrame:
    """Keep one document of each group of near copies: five-word shingles, similarity 0.8 or more.

    Rows that share a doc_id are one document; rows without one can't be told apart and stay.
    """
    copies = near_duplicates(docs).where("not kept and doc_id is not null").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def mask_all_secrets(spark: SparkSession, docs: DataFrame, dataset_root: str) -> DataFrame:
    """Replace every secret in the text by its kind in brackets. No document is dropped."""
    found = with_secrets(docs, added="_spans")
    masked = found.withColumn("text", mask_secrets(F.col("text"), F.col("_spans")))
    return masked.withColumn("n_chars", F.when(F.size("_spans") > 0, F.length("text").cast("long")).otherwise(F.col("n_chars"))).select(*docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, dataset_root: str) -> DataFrame:
    """Take each source's documents as often as its weight in the mix asks for, in whole documents.

    Documents that the mix doesn't take, and those without words, are left out. A
    document without doc_id is told apart by what it holds.
    """
    named = docs.withColumn("_named", F.coalesce("doc_id", F.xxhash64(*docs.columns)))
    copies = mix_sources(named.select(F.col("_named").alias("doc_id"), "text", "source")).where("copies > 0")
    copies = copies.groupBy(F.col("doc_id").alias("_named")).agg(F.max("copies").alias("_copies"))
    taken = named.join(copies, "_named").withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies"))))
    return taken.select(*docs.columns)


def encode_texts(spark: SparkSession, docs: DataFrame, dataset_root: str) -> DataFrame:
    """Token ids of every text, with the vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    encoding = load_encoding(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return encode_documents(docs, encoding).withColumn("n_tokens", F.size("token_ids"))


STAGES = [
    ("language identification", keep_known_languages),
    ("near-duplicate removal", drop_near_duplicates),
    ("secret masking", mask_all_secrets),
    ("source mixing", mix_to_weights),
    ("token encoding", encode_texts),
]


def run(spark: SparkSession, dataset_root: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the encoded texts.

    Each stage's result is written and read again; once the next one is stored, it is removed.
    """
    docs = spark.read.parquet(f"{dataset_root}/documents.parquet")
    folder = new_run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, dataset_root).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
        if number:
            fs, before = storage(spark, f"{folder}/{number - 1}")
            fs.delete(before, True)
    return docs
