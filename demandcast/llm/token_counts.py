"""Exact token counts of texts of any length.

A tokenizer needs memory in proportion to the text that it encodes at once. Long
texts are therefore encoded in overlapping chunks. Two neighbouring encodings are
spliced at the end of a word that both have found whole: from there on a
tokenizer that splits text into words first sees the same characters in the same
state, so both would go on alike. If an overlap holds no such place, as within a
very long run of letters, it is widened until one appears.
"""

from __future__ import annotations

import os
from bisect import bisect_left
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame

from demandcast.llm.batches import bound_batches, keyed_text, map_keyed

#: Characters encoded at once, and those that two neighbours first share.
CHUNK_CHARS = 1 << 16
OVERLAP_CHARS = 256
#: What a tokenizer looks ahead at most beyond a word, besides its added tokens.
_LOOKAHEAD = 8


class _Chunk:
    """The words of one encoded stretch: where each ends in the text, and how many
    tokens there are up to there."""

    def __init__(self, tokenizer, text: str, begin: int, end: int):
        self.begin, self.end = begin, min(end, len(text))
        encoding = tokenizer.encode(text[begin:end], add_special_tokens=False)
        words, offsets = encoding.word_ids, encoding.offsets
        last = [i for i in range(len(words)) if i + 1 == len(words) or words[i] is None or words[i + 1] != words[i]]
        self.ends = [begin + offsets[i][1] for i in last]
        self.tokens = [i + 1 for i in last]
        self.total = len(words)

    def upto(self, place: int) -> int:
        """Tokens up to the word that ends at ``place``."""
        at = bisect_left(self.ends, place)
        return self.tokens[at] if at < len(self.ends) and self.ends[at] == place else 0


def _common_end(left: _Chunk, right: _Chunk, margin: int) -> int | None:
    """The last place where a word ends in both, clear of the cut ends of both.

    The first words of the right chunk may be parts of longer ones, and the last
    ones of the left chunk may go on in the text, so places within the margin of
    either cut prove nothing.
    """
    known = set(right.ends[:bisect_left(right.ends, left.end)])
    for place in reversed(left.ends):
        if place < right.begin + margin:
            return None
        if place <= left.end - margin and place in known:
            return place
    return None


def count_long(tokenizer, text: str, chunk: int = CHUNK_CHARS, overlap: int = OVERLAP_CHARS) -> int:
    """Tokens of ``text``, encoding about ``chunk`` characters at once."""
    margin = _LOOKAHEAD + max((len(t.content) for t in tokenizer.get_added_tokens_decoder().values()), default=0)
    overlap = max(overlap, 2 * margin + 1)
    chunk = max(chunk, 2 * overlap)
    left, before, start = _Chunk(tokenizer, text, 0, chunk), 0, 0
    while left.end < len(text):
        width, place = overlap, None
        while place is None:
            begin = max(start, left.end - width)
            right = _Chunk(tokenizer, text, begin, left.end + chunk)
            if begin == start:
                # The overlap has grown over all of the left chunk, which begins at
                # a proven place (or the text's start): the new chunk replaces it.
                place = start
            else:
                place = _common_end(left, right, margin)
                width *= 2
        if place > start:
            before += left.upto(place) - left.upto(start)
        left, start = right, place
    return before + left.total - left.upto(start)


def counter(tokenizer_json: str, chunk: int, overlap: int) -> Callable[[list[str]], list[int]]:
    # Spark runs a task on each core; threads of the library's own would add memory, not speed.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def count(texts: list[str]) -> list[int]:
        short = [t for t in texts if len(t) <= chunk]
        fast = iter(tokenizer.encode_batch_fast(short, add_special_tokens=False))
        return [len(next(fast)) if len(t) <= chunk else count_long(tokenizer, t, chunk, overlap) for t in texts]
    return count


def count_tokens(docs: DataFrame, tokenizer_json: str, limit: int = 512, id_col: str = "doc_id",
                 text_col: str = "text", chunk: int = CHUNK_CHARS, overlap: int = OVERLAP_CHARS) -> DataFrame:
    """``doc_id, n_bytes, n_tokens, over_limit`` of every row's whole text.

    ``tokenizer_json`` is the content of a ``tokenizers`` file that splits texts
    into words before it merges (byte-level BPE does); it travels with the tasks,
    so executors need no copy of the file. No special tokens are added; their
    strings inside a text count as the library counts them by default. Null and
    empty texts have no tokens. Repeated rows each get their own result, and
    other columns are ignored. There is no shuffle.
    """
    bound_batches(docs.sparkSession)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        count = counter(tokenizer_json, chunk, overlap)
        for batch in batches:
            n_tokens, texts = [], list(batch["text"])
            for at in range(0, len(texts), 64):
                n_tokens += count(texts[at:at + 64])
            yield pd.DataFrame({"doc_id": batch["doc_id"], "n_bytes": [len(t.encode()) for t in texts],
                                "n_tokens": n_tokens, "over_limit": [n > limit for n in n_tokens]})

    return map_keyed(keyed_text(docs, id_col, text_col), "doc_id", run, "n_bytes long, n_tokens long, over_limit boolean")
