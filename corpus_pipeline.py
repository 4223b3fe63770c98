"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the input table directory.
All but the last return documents with the schema unchanged. As throughout `gridform.llm`, rows with
a null id are dropped, rows sharing an id are one document, and null text is treated as empty.
"""

from pyspark.sql import DataFrame, SparkSession

from gridform.llm.corpus import limit_arrow_batch_size
from gridform.llm.decontamination import Decontaminator
from gridform.llm.exact_dedup import drop_exact_duplicates
from gridform.llm.jaccard_join import JaccardJoin
from gridform.llm.jobs import LANGUAGE_PIECES, packing_plan
from gridform.llm.language import LanguageIdentifier, PieceTrie
from gridform.llm.tokens import resolve_tokenizer_path
from gridform.runtime import ScratchDir, new_run_dir, trigger_executor_gc
from gridform.sources.tables import read_raw_table


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language identifier on `lang` and drop texts with no letters or no language above 50% probability.

    Documents with a null `lang` are classified like any other. If every `lang` is null, all documents are kept.
    """
    trie = PieceTrie.from_rank_file(resolve_tokenizer_path(LANGUAGE_PIECES))
    trigger_executor_gc(spark)
    with limit_arrow_batch_size(spark):
        return LanguageIdentifier.fit(docs, trie).drop_unidentified(docs)


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by text, ignoring ASCII case and keeping the largest id."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate at 80% Jaccard similarity of five-word shingles, keeping the smallest id and all empty texts."""
    trigger_executor_gc(spark)
    with limit_arrow_batch_size(spark):
        return JaccardJoin(shingle_words=5, percent=80).drop_near_copies(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the `benchmark` table. If it has no items, all are kept."""
    trigger_executor_gc(spark)
    return Decontaminator().drop_contaminated(
        docs, read_raw_table(spark, sf_dir, "benchmark")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack document chunks into 1,024-token sequences. An empty text yields only its end-of-text token."""
    trigger_executor_gc(spark)
    return packing_plan(docs)


STAGES = [
    ("language_id", keep_identified_languages),
    ("exact_dedup", remove_exact_copies),
    ("ngram_jaccard_join", remove_near_copies),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each stage's output as Parquet.

    The final output stays in the shared directory; intermediate outputs are deleted at the end.
    """
    docs = read_raw_table(spark, sf_dir, "documents")
    output_path = new_run_dir(spark)
    *filter_stages, (_, last_stage) = STAGES
    with ScratchDir(spark) as scratch:
        for _, stage in filter_stages:
            docs = scratch.keep(stage(spark, docs, sf_dir))
        last_stage(spark, docs, sf_dir).write.parquet(output_path)
    return spark.read.parquet(output_path)
