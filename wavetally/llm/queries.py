"""Queries that run each corpus operator on a corpus directory and return compact result rows."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wavetally.functions.sql import literal
from wavetally.llm.bpe import BpeVocabulary, round_trip
from wavetally.llm.decontamination import find_leaks, split_items
from wavetally.llm.jaccard import jaccard_join
from wavetally.llm.language import LanguageModel
from wavetally.llm.lattice import SubwordModel
from wavetally.llm.license_templates import CORE_PHRASES
from wavetally.llm.licenses import scan_licenses
from wavetally.llm.likelihood import score_likelihood
from wavetally.llm.neighbours import nearest_neighbours
from wavetally.llm.pii import CORE_RECOGNIZERS, find_personal_data
from wavetally.llm.quality import MIN_QUALITY, QualityModel
from wavetally.llm.repeats import remove_repeats
from wavetally.llm.tables import read_documents, read_table
from wavetally.llm.vocabulary import (
    BPE_RANKS_FILE,
    SUBWORD_SCORES_FILE,
    resolve_tokenizer_path,
)
from wavetally.operators.frames import project, summarize


def in_fold(num_folds: int, fold: int) -> Column:
    """Return a predicate: the CRC-32 of the ``doc_id`` string modulo ``num_folds`` is ``fold``."""
    return F.expr(f"crc32(binary(string(doc_id))) % {num_folds} = {fold}")


def jaccard_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose three-word shingles have a Jaccard similarity of at least 0.9."""
    return jaccard_join(
        read_table(spark, data_dir, "documents"), width=3, threshold=0.9
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's PII spans as ``kind:start:end``.

    Spans of the four core kinds are also counted, and ``base_sha256`` is the digest of their list.
    """
    kinds = {
        recognizer.kind: literal(recognizer.kind) for recognizer in CORE_RECOGNIZERS
    }

    def filter_spans(*kind_literals: str) -> str:
        return (
            f"filter(personal_data, span -> span.kind IN ({', '.join(kind_literals)}))"
        )

    def format_spans(spans: str) -> str:
        return f"array_join(transform({spans}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"

    return project(
        find_personal_data(read_documents(spark, data_dir)),
        "doc_id",
        **{
            f"n_{kind}": f"bigint(size({filter_spans(name)}))"
            for kind, name in kinds.items()
        },
        base_sha256=f"sha2({format_spans(filter_spans(*kinds.values()))}, 256)",
        spans=format_spans("personal_data"),
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, with one of four folds ``held_out`` from training."""
    docs = read_documents(spark, data_dir)
    held_out = in_fold(4, 2)
    predictions = LanguageModel.fit(docs.where(~held_out)).predict(docs)
    score = F.col("lang_score").alias("score")
    return predictions.select("doc_id", held_out.alias("held_out"), "lang_pred", score)


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten nearest neighbours of each embedding whose id is divisible by 100."""
    embeddings = read_table(spark, data_dir, "embeddings")
    neighbours = nearest_neighbours(
        embeddings.where("vec_id % 100 = 0"), embeddings, k=10
    )
    return neighbours.withColumnRenamed("distance", "score")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality, with one of five label folds ``held_out`` from training."""
    docs = read_documents(spark, data_dir)
    held_out = in_fold(5, 0)
    model = QualityModel.fit(
        docs, read_table(spark, data_dir, "labels").where(~held_out)
    )
    return project(
        model.score(docs).withColumn("held_out", held_out),
        "doc_id",
        "held_out",
        score="quality_score",
        predicted=f"int(quality_score >= {MIN_QUALITY}D)",
    )


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's license labels, with its best match's similarity as ``score``.

    The ``base`` columns, ``first_word`` and ``last_word`` cover only core phrase matches.
    """

    def format_labels(matches: str) -> str:
        return f"array_join(array_sort(array_distinct({matches}.label)), ',')"

    scanned = scan_licenses(read_documents(spark, data_dir))
    return project(
        project(
            scanned,
            "*",
            core=f"filter(licenses, one -> one.template < {len(CORE_PHRASES)})",
        ),
        "doc_id",
        n_words="bigint(n_words)",
        n_base="bigint(size(core))",
        first_word="array_min(core.start)",
        last_word="array_max(core.start)",
        base_labels=format_labels("core"),
        labels=format_labels("licenses"),
        score="coalesce(array_max(licenses.similarity), 0D)",
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """List documents that contain benchmark items, with item ids and maximum overlap scores."""
    items = split_items(read_table(spark, data_dir, "benchmark"))
    metrics = ("bm25", "overlap", "question_overlap", "answer_overlap")
    return summarize(
        find_leaks(read_documents(spark, data_dir), items),
        ["doc_id"],
        n_items="bigint(size(collect_set(item_id)))",
        items="array_join(cast(sort_array(collect_set(item_id)) AS array<string>), ',')",
        **{name: f"max({name})" for name in metrics},
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate passages of at least 50 bytes and return per-document statistics."""
    return project(
        remove_repeats(read_table(spark, data_dir, "documents"), min_length=50),
        "doc_id",
        n_bytes="bigint(coalesce(octet_length(text), 0))",
        n_removed="aggregate(repeats, 0L, (total, span) -> total + span.end - span.start)",
        n_spans="bigint(size(repeats))",
        kept_sha256="sha2(kept, 256)",
    )


def lattice_likelihoods(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Score every document's likelihood, with one of seven folds ``held_out`` from training."""
    model = SubwordModel.from_sentencepiece(
        resolve_tokenizer_path(SUBWORD_SCORES_FILE, tokenizer_dir)
    )
    held_out = in_fold(7, 2)
    scores = score_likelihood(
        read_documents(spark, data_dir), model, ~held_out, refit=True
    )
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])


def token_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode every document, and return digests of its token ids and decoded bytes."""
    vocabulary = BpeVocabulary.from_file(
        resolve_tokenizer_path(BPE_RANKS_FILE, tokenizer_dir)
    )
    return project(
        round_trip(read_documents(spark, data_dir), vocabulary),
        "doc_id",
        n_tokens="bigint(size(token_ids))",
        ids_sha256="sha2(array_join(cast(token_ids AS array<string>), ','), 256)",
        decoded_sha256="sha2(decoded, 256)",
    )
