"""Jobs that run the corpus operators on a directory of `documents`, `labels`, `benchmark` and `pages` tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridform.llm.corpus import assign_fold
from gridform.llm.decontamination import Decontaminator
from gridform.llm.exact_dedup import read_duplicate_groups, start_deduplication
from gridform.llm.jaccard_join import JaccardJoin
from gridform.llm.language import LanguageIdentifier, PieceTrie
from gridform.llm.language_model import LanguageModel
from gridform.llm.line_dedup import remove_repeated_lines
from gridform.llm.packing import split_into_pieces, assign_to_sequences
from gridform.llm.token_files import read_token_files, write_token_files
from gridform.llm.tokens import Encoder, resolve_tokenizer_path
from gridform.llm.toxicity import ToxicityModel
from gridform.llm.url_filter import ALLOW, BLOCK, apply_url_rules
from gridform.operators.frames import create_literal_df
from gridform.runtime import new_run_dir
from gridform.sources.tables import read_raw_table

TOKENIZER = "byte_bpe_50k.json"
LANGUAGE_PIECES = "byte_bpe_multi_50k.tiktoken"
SEQUENCE_TOKENS = 1024

URL_RULES = [
    {"host": "org", "path": "/", "verdict": ALLOW},
    {"host": "example.org", "path": "/es/", "verdict": BLOCK},
    {"host": "example.org", "path": "/en/1", "verdict": BLOCK},
    {"host": "com", "path": "/fr/", "verdict": ALLOW},
    {"host": "com", "path": "/de/", "verdict": BLOCK},
]


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run streaming exact deduplication and map each document to the copy that is retained."""
    run_dir = new_run_dir(spark)
    start_deduplication(
        spark, f"{data_dir}/documents.parquet", run_dir
    ).awaitTermination()
    return (
        read_duplicate_groups(spark, run_dir)
        .withColumn("text_sha256", F.lower(F.hex("digest")))
        .drop("digest")
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the documents into sequences of 1,024 tokens and return the position of each piece."""
    return packing_plan(read_raw_table(spark, data_dir, "documents"))


def packing_plan(docs_df: DataFrame) -> DataFrame:
    """Return each piece's sequence position and a checksum of its token ids. The end-of-document token id is 2."""
    encoder = Encoder.from_file(
        docs_df.sparkSession, resolve_tokenizer_path(TOKENIZER), end_id=2
    )
    return assign_to_sequences(
        _replace_ids_with_checksum(
            split_into_pieces(docs_df, encoder, SEQUENCE_TOKENS)
        ),
        SEQUENCE_TOKENS,
    )


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, holding out a quarter of the documents from training."""
    docs_df = read_raw_table(spark, data_dir, "documents")
    is_held_out = assign_fold(4) == 2
    model = LanguageIdentifier.fit(
        docs_df.filter(~is_held_out),
        PieceTrie.from_rank_file(resolve_tokenizer_path(LANGUAGE_PIECES)),
    )
    return model.predict(docs_df).select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from every document the runs of three or more lines that occur earlier in the corpus."""
    return remove_repeated_lines(read_raw_table(spark, data_dir, "documents"))


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write token ids to seekable files, then read them back and checksum them. The end-of-document token id is 0."""
    run_dir = new_run_dir(spark)
    encoder = Encoder.from_file(spark, resolve_tokenizer_path(TOKENIZER), end_id=0)
    write_token_files(read_raw_table(spark, data_dir, "documents"), run_dir, encoder)
    return _replace_ids_with_checksum(read_token_files(spark, run_dir))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag benchmark contamination: the items that each document contains as exact or near matches."""
    return Decontaminator().flag(
        *(
            read_raw_table(spark, data_dir, table)
            for table in ("documents", "benchmark")
        )
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, holding out a fifth of the labels from training."""
    docs_df = read_raw_table(spark, data_dir, "documents")
    is_held_out = assign_fold(5) == 0
    model = ToxicityModel.fit(
        docs_df, read_raw_table(spark, data_dir, "labels").filter(~is_held_out)
    )
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return model.score(docs_df).select(
        "doc_id", is_held_out.alias("held_out"), "score", predicted
    )


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents, using three-word shingles and a Jaccard similarity threshold of 90%."""
    return JaccardJoin(shingle_words=3, percent=90).components(
        read_raw_table(spark, data_dir, "documents")
    )


def text_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's probability under a language model, holding out a seventh of them from training."""
    docs_df = read_raw_table(spark, data_dir, "documents")
    is_held_out = assign_fold(7) == 2
    model = LanguageModel.fit(docs_df.filter(~is_held_out))
    train_tokens = F.lit(model.vocabulary.n_tokens).cast("bigint").alias("train_tokens")
    columns = (
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )
    return model.score(docs_df).select("doc_id", *columns)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page according to `URL_RULES`. Pages that match no rule are allowed."""
    return apply_url_rules(
        read_raw_table(spark, data_dir, "pages"), create_literal_df(spark, URL_RULES)
    ).drop("url")


def _replace_ids_with_checksum(tokenized_df: DataFrame) -> DataFrame:
    return tokenized_df.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
