"""Token counts of the sections of a text, from one encoding of the whole text.

Counting sections one by one gives other totals than the whole, since tokens may span a
boundary. Here the whole text is encoded once; the span of every token is joined to the
sections it overlaps, and a token that crosses a boundary is given out by a stated rule:

* ``most``: to the section that holds most of its bytes, the earlier one on a tie;
* ``first``: to the section where it starts;
* ``share``: to each section in proportion to its bytes.

With sections that cover the text, the counts add up to the text's tokens under any rule.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame

RULES = ("most", "first", "share")
# How the byte-level vocabularies split a text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


# White space as the split pattern knows it, in runs too long for its engine.
LONG_BLANK = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{50000,}")


def encode_whole(encoding: tiktoken.Encoding, text: str) -> list[int]:
    """The tokens of ``text``, however long its runs of white space are.

    The split pattern makes such a run one piece, without its last character if a word
    follows. So long runs are cut out there and encoded as the pieces they are.
    """
    tokens, start = [], 0
    for blank in LONG_BLANK.finditer(text):
        end = blank.end() - (blank.end() < len(text))
        tokens += encoding.encode_ordinary(text[start : blank.start()])
        tokens += encoding._encode_single_piece(text[blank.start() : end])
        start = end
    return tokens + encoding.encode_ordinary(text[start:])


@lru_cache(maxsize=2)
def _encoding(ranks: str) -> tuple[tiktoken.Encoding, np.ndarray]:
    """The encoding for a rank file's content, and the bytes in each of its tokens."""
    tokens = {base64.b64decode(token): int(rank) for token, rank in map(str.split, ranks.splitlines())}
    sizes = np.zeros(max(tokens.values()) + 1, dtype=np.int64)
    sizes[list(tokens.values())] = [len(token) for token in tokens]
    return tiktoken.Encoding("sections", pat_str=SPLIT_PATTERN, mergeable_ranks=tokens, special_tokens={}), sizes


def line_sections(text: str) -> list[tuple[int, int]]:
    """The lines of a text as (start, end) in code points, each with its newline."""
    spans, start = [], 0
    for line in text.split("\n"):
        spans.append((start, min(start + len(line) + 1, len(text))))
        start += len(line) + 1
    return spans


def attribute(token_sizes: np.ndarray, sections: np.ndarray, rule: str) -> np.ndarray:
    """Tokens per section: ``token_sizes`` in bytes in order, ``sections`` as sorted byte spans.

    Sections must not overlap. Tokens outside all of them are not counted.
    """
    counts = np.zeros(len(sections))
    ends = np.cumsum(token_sizes)
    starts = ends - token_sizes
    first = np.searchsorted(sections[:, 1], starts, side="right")
    last = np.searchsorted(sections[:, 0], ends, side="left") - 1
    overlaps = first <= last
    at = np.minimum(first, len(sections) - 1)
    whole = overlaps & (sections[at, 0] <= starts) & (ends <= sections[at, 1])
    counts += np.bincount(first[whole], minlength=len(sections))
    for token in np.flatnonzero(overlaps & ~whole):
        among = np.arange(first[token], last[token] + 1)
        shared = np.minimum(sections[among, 1], ends[token]) - np.maximum(sections[among, 0], starts[token])
        if rule == "share":
            counts[among] += shared / token_sizes[token]
        elif rule == "most":
            counts[among[np.argmax(shared)]] += 1
        elif sections[among[0], 0] <= starts[token]:
            counts[among[0]] += 1
    return counts


def count_section_tokens(
    docs: DataFrame,
    ranks_path: str,
    *,
    sections: Callable[[str], list[tuple[int, int]]] = line_sections,
    rule: str = "most",
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """One row per document and section: ``section`` (from 0), ``start``, ``end``, ``n_tokens``.

    ``sections`` gives sorted spans of code points that do not overlap, the lines of the
    text by default. The rank file is read where the job is started. A null text counts as
    empty; an empty text has one empty line without tokens. Repeated rows are counted
    separately, and an empty table gives no rows.
    """
    if rule not in RULES:
        raise ValueError(f"rule must be one of {RULES}")
    with open(ranks_path, encoding="ascii") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())
    names = [id_column, "section", "start", "end", "n_tokens"]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding, sizes = _encoding(shared.value)
        for whole in batches:
            for begin in range(0, whole.num_rows, 500):
                batch = whole.slice(begin, 500)
                rows, numbers, spans, totals = [], [], [], []
                for row, text in enumerate(batch.column(1).to_pylist()):
                    text = text or ""
                    found = np.array(sections(text), dtype=np.int64).reshape(-1, 2)
                    if not len(found):
                        continue
                    places = found
                    if not text.isascii():
                        data = np.frombuffer(text.encode(), dtype=np.uint8)
                        places = np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))[found]
                    tokens = np.array(encode_whole(encoding, text), dtype=np.int64)
                    rows.append(np.full(len(found), row))
                    numbers.append(np.arange(len(found)))
                    spans.append(found)
                    totals.append(attribute(sizes[tokens], places, rule))
                if not rows:
                    continue
                spans = np.concatenate(spans)
                columns = [
                    batch.column(0).take(pa.array(np.concatenate(rows))),
                    pa.array(np.concatenate(numbers), pa.int32()),
                    pa.array(spans[:, 0]),
                    pa.array(spans[:, 1]),
                    pa.array(np.concatenate(totals)),
                ]
                yield pa.RecordBatch.from_arrays(columns, names=names)

    kind = docs.schema[id_column].dataType.simpleString()
    schema = f"`{id_column}` {kind}, section int, start bigint, end bigint, n_tokens double"
    return docs.select(id_column, text_column).mapInArrow(count, schema)
