"""Detect license text by n-gram diagonal voting, using only DataFrame functions.

Each document's hashed word n-grams are joined to the n-grams of all templates. A hit votes for
its *diagonal*, the position in the document minus the position in the template. All hits from a
verbatim copy lie on one diagonal. An inserted or deleted word shifts later hits to an adjacent
diagonal, so nearby diagonals are merged. A span with enough votes is then verified by its
word-level edit distance from the template.
"""

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wavetally.errors import InputError
from wavetally.llm.corpus import (
    join_findings,
    document_key,
    with_join_hint,
    checkpoint_table,
    sanitized_text,
)
from wavetally.llm.license_templates import TEMPLATES, LicenseTemplate
from wavetally.operators.frames import create_literal_table, project, summarize

NGRAM_WORDS = 3
MAX_DRIFT = 6
# Templates are broadcast, and a word's index in its template must fit in one UTF-16 code unit.
MAX_WORDS_OF_ALL_TEMPLATES = 1_000_000
MAX_WORDS_PER_TEMPLATE = 50_000

_SEPARATOR_PATTERN = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def _split(text: Column) -> Column:
    return F.array_remove(F.split(text, _SEPARATOR_PATTERN), "")


def _tokenize_text() -> Column:
    return _split(
        F.translate(sanitized_text(), ascii_uppercase, ascii_lowercase)
    ).alias("words")


def _explode_ngrams(texts: DataFrame, ngram_size: int, position_col: str) -> DataFrame:
    """Return one row per n-gram of ``ngram_size`` words, with its start position and hash."""
    # posexplode_outer stops Catalyst from splitting the text again to check for an empty array.
    exploded = texts.selectExpr(
        "*", f"posexplode_outer(words) AS ({position_col}, word)"
    )
    ngram_sql = ", ".join(
        f"get(words, {position_col} + {i})" for i in range(ngram_size)
    )
    full_ngrams = exploded.where(f"{position_col} + {ngram_size} <= size(words)")
    return project(full_ngrams, "*", gram=f"xxhash64({ngram_sql})")


def _build_template_table(
    spark: SparkSession, templates: Sequence[LicenseTemplate]
) -> tuple[DataFrame, int]:
    """Tokenize the templates and choose an n-gram size no longer than the shortest template."""
    rows = [
        (i, template.label, template.exact, template.text)
        for i, template in enumerate(templates)
    ]
    schema = {
        "template": "int",
        "label": "string",
        "exact": "boolean",
        "text": "string",
    }
    template_df = create_literal_table(spark, rows, **schema).select(
        "template", "label", "exact", _tokenize_text()
    )
    word_counts = [count for (count,) in template_df.select(F.size("words")).collect()]
    if min(word_counts, default=0) == 0:
        raise InputError(
            "a license scan needs templates, and each of them needs a word"
        )
    if (
        max(word_counts) > MAX_WORDS_PER_TEMPLATE
        or sum(word_counts) > MAX_WORDS_OF_ALL_TEMPLATES
    ):
        raise InputError("the license templates are too long")
    return template_df, min(NGRAM_WORDS, *word_counts)


def _collect_diagonal_hits(
    docs: DataFrame, templates: DataFrame, ngram_size: int
) -> DataFrame:
    """Group n-gram hits by document, template and diagonal.

    Each hit includes its own words and the next few, so verification does not rescan the
    documents and only the hits are shuffled.
    """
    template_ngrams = _explode_ngrams(templates, ngram_size, "offset")
    template_ngrams = project(
        template_ngrams, "gram", "template", "exact", "offset", length="size(words)"
    )
    doc_ngrams = _explode_ngrams(
        docs.select(document_key().alias("key"), _tokenize_text()),
        ngram_size,
        "position",
    )
    hits = project(
        doc_ngrams.join(F.broadcast(template_ngrams), "gram"),
        *("key", "template", "exact", "length", "position", "offset"),
        diagonal="position - offset",
        seen=f"slice(words, position + 1, {ngram_size + MAX_DRIFT})",
    )
    return summarize(
        hits,
        ["key", "template", "exact", "length", "diagonal"],
        hits="collect_set(struct(position, offset, seen))",
    )


def _merge_diagonals(
    diagonals: DataFrame, ngram_size: int, min_similarity: float
) -> DataFrame:
    """Merge nearby diagonals into bands, keeping those with enough votes for ``min_similarity``."""
    window_sql = "OVER (PARTITION BY key, template ORDER BY diagonal)"
    starts_band = f"exact OR diagonal - lag(diagonal) {window_sql} > {MAX_DRIFT}"
    banded = project(
        project(diagonals, "*", opens=starts_band),
        "*",
        band=f"count_if(opens) {window_sql}",
    )
    bands = summarize(
        banded,
        ["key", "template", "exact", "length", "band"],
        hits="sort_array(flatten(collect_list(hits)))",
    )
    max_edits = f"if(exact, 0, ceil(length * {1 - min_similarity}D))"
    return bands.where(
        f"size(array_distinct(hits.offset)) > length - {ngram_size} * (1 + {max_edits})"
    )


def _verify(bands: DataFrame, templates: DataFrame, ngram_size: int) -> DataFrame:
    """Score spans by edit distance to their template. Words not covered by a hit are mismatches."""
    gap_to_next_hit = (
        f"coalesce(get(hits, i + 1).position - hit.position, {ngram_size})"
    )
    padding = f"array_repeat('', {gap_to_next_hit} - size(hit.seen))"
    spans = project(
        bands,
        *("key", "template", "length"),
        start="bigint(hits[0].position)",
        span=f"flatten(transform(hits, (hit, i) -> slice(hit.seen, 1, {gap_to_next_hit}) || {padding}))",
    )

    def encode_as_chars(words_col: str) -> str:
        char_sql = (
            "decode(unhex(lpad(hex(array_position(words, word)), 4, '0')), 'UTF-16BE')"
        )
        return f"array_join(transform({words_col}, word -> {char_sql}), '')"

    span_distances = project(
        spans.join(F.broadcast(templates), "template"),
        *("key", "template", "label", "exact", "length", "start"),
        end="start + size(span)",
        edits=f"levenshtein({encode_as_chars('span')}, {encode_as_chars('words')})",
    )
    return project(
        span_distances,
        "*",
        similarity="(length - edits) / length",
        merit="length - 2 * edits",
    )


def _select_best_matches(matches: DataFrame) -> DataFrame:
    """Collect matches per document, keeping only the best among overlapping fuzzy matches."""
    fields = "start, end, template, label, similarity"
    matches_by_doc = summarize(
        matches, ["key"], found=f"collect_list(struct({fields}, exact, merit))"
    )
    mostly_overlaps = (
        "2 * (least(a.end, b.end) - greatest(a.start, b.start)) > a.end - a.start"
    )
    has_better_match = (
        f"exists(found, b -> NOT b.exact AND b.merit > a.merit AND {mostly_overlaps})"
    )
    output_fields = ", ".join(f"a.{name} AS {name}" for name in fields.split(", "))
    best_matches = f"transform(filter(found, a -> a.exact OR NOT {has_better_match}), a -> struct({output_fields}))"
    return project(matches_by_doc, "key", licenses=f"sort_array({best_matches})")


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    min_similarity: float = 0.8,
) -> DataFrame:
    """Add ``n_words`` and ``licenses``, an array of all template matches in each text.

    Text is split on non-alphanumeric ASCII characters, and ASCII letters are lowercased. Each
    match has ``start`` and exclusive ``end`` (zero-based word offsets), ``template`` (its index in
    ``templates``), ``label`` and ``similarity`` (1 minus the edits per template word).

    Null and empty texts have zero words and an empty array. Overlapping matches that tie are all
    kept. Each row gets the matches for its own text, even if its id is null or duplicated. An
    empty corpus returns no rows.
    """
    template_df, ngram_size = _build_template_table(docs.sparkSession, templates)
    bands = _merge_diagonals(
        _collect_diagonal_hits(docs, template_df, ngram_size),
        ngram_size,
        min_similarity,
    )
    matches = _verify(bands, template_df, ngram_size).where(
        f"similarity >= if(exact, 1, {min_similarity}D)"
    )
    findings = with_join_hint(
        checkpoint_table(_select_best_matches(matches)), "80 + 80 * size(licenses)"
    )
    return join_findings(
        docs.withColumn("n_words", F.size(_split(sanitized_text()))),
        findings,
        "licenses",
    )
