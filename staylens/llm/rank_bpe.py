"""Faster byte-level BPE for bulk jobs, using `tiktoken` for rank-based merging."""

from collections.abc import Iterator, Mapping
from functools import cached_property

import tiktoken

from staylens.llm.byte_bpe import ByteBpe

# The byte-level pre-tokenization pattern that is built into `tokenizers`.
PRETOKENIZE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Very long words or whitespace overflow tiktoken's regex stack, so longer runs use the base class.
_MAX_RUN_LENGTH = 1 << 14


class RankBpe(ByteBpe):
    """A `tiktoken`-backed `ByteBpe` with identical token ids, offsets and decoding."""

    def __init__(self, ranks: Mapping[bytes, int]):
        super().__init__(ranks)
        self._ranks = dict(ranks)

    def __getstate__(self) -> dict:
        return super().__getstate__() | {"_ranks": self._ranks}

    @cached_property
    def _encoding(self) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "ranks",
            pat_str=PRETOKENIZE_PATTERN,
            mergeable_ranks=self._ranks,
            special_tokens={},
        )

    def _encode_runs(self, runs: list[str]) -> Iterator[list[int]]:
        for run in runs:
            if len(run) <= _MAX_RUN_LENGTH:
                yield self._encoding.encode_ordinary(run)
            else:
                yield from super()._encode_runs([run])
