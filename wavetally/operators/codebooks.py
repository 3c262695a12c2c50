"""Dictionary encoding of repeated labels as single characters, to reduce shuffle size.

A codebook maps each label to its code and each code to its label, leaving other strings
unchanged. Applying it twice therefore restores any string exactly: the sample it was built from
affects only the compression ratio.
"""

from collections import Counter, defaultdict
from collections.abc import Mapping, Sequence
from functools import partial
from itertools import chain
from string import ascii_letters, digits, punctuation

from pyspark.sql import DataFrame

from wavetally.functions.sql import Sql, constant
from wavetally.operators.frames import project
from wavetally.parallel import run_in_parallel

SAMPLE_ROWS = 1_000
MAX_LABEL_BYTES = 400

# Single-byte characters come first, so they are assigned to the most frequent labels.
_CODES = ascii_letters + digits + punctuation + "".join(map(chr, range(0xC0, 0x180)))

Codebook = Mapping[str, str]


def learn_codebooks(
    dfs: Sequence[DataFrame], array_expr: Sql, codebook_idx: Sql = "at"
) -> list[Codebook]:
    """Build codebooks from repeated labels in ``array_expr``, using each DataFrame's first rows.

    ``codebook_idx`` is a SQL expression that selects the codebook for the element at index ``at``.
    """
    entries = (
        f"transform({array_expr}, (text, at) -> array(string({codebook_idx}), text))"
    )
    short_entries = (
        f"filter({entries}, entry -> octet_length(entry[1]) <= {MAX_LABEL_BYTES})"
    )
    sample_jobs = (
        partial(project(df, entries=short_entries).take, SAMPLE_ROWS) for df in dfs
    )
    label_counts: dict[int, Counter[str]] = defaultdict(Counter)
    for row in chain(*run_in_parallel(dfs[0].sparkSession, *sample_jobs)):
        for idx, text in row.entries or ():
            label_counts[int(idx)][text] += 1
    return [
        _build_codebook(label_counts[idx])
        for idx in range(max(label_counts, default=-1) + 1)
    ]


def _build_codebook(label_counts: Counter[str]) -> Codebook:
    labels = (
        text
        for text, count in label_counts.most_common()
        if count > 1 and len(text) > 1
    )
    codes = (code for code in _CODES if code not in label_counts)
    pairs = zip(labels, codes, strict=False)
    return dict(
        entry for label, code in pairs for entry in ((label, code), (code, label))
    )


def swap_codes(
    array_expr: Sql, codebooks: Sequence[Codebook], codebook_idx: Sql = "at"
) -> Sql:
    """Encode a string array, or decode an encoded one. Null elements become empty strings."""
    codebook = f"get({constant(list(codebooks), 'array<map<string, string>>')}, {codebook_idx})"
    return f"transform({array_expr}, (text, at) -> if(text != '', coalesce({codebook}[text], text), ''))"
