"""Readers for pretrained tokenizer vocabularies. The files are only needed on the driver."""

import base64
import os
from pathlib import Path
from typing import NamedTuple

import sentencepiece

# SentencePiece's marker for the space before a word.
_WORD_START_MARKER = "▁"


class Piece(NamedTuple):
    """A SentencePiece vocabulary entry. Word-initial pieces have a leading space."""

    spelling: bytes
    score: float
    is_fallback_byte: bool = False


def get_tokenizer_path(filename: str, directory: str | None = None) -> Path:
    """Return the path to `filename` in `directory`, which defaults to `$TOKENIZER_DIR`."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(f"Set TOKENIZER_DIR to the folder that holds {filename}")
    return Path(directory, filename)


def read_ranks(path: str | Path) -> dict[bytes, int]:
    """Read a rank file with one base64-encoded token and its ID per line."""
    lines = map(bytes.split, Path(path).read_bytes().splitlines())
    return {base64.b64decode(token): int(rank) for token, rank in filter(None, lines)}


def read_pieces(path: str | Path) -> list[Piece]:
    """Read a SentencePiece vocabulary, excluding control, unknown and unused pieces."""
    model = sentencepiece.SentencePieceProcessor(model_file=str(path))
    pieces = []
    for piece_id in range(len(model)):
        token = model.id_to_piece(piece_id)
        score = model.get_score(piece_id)
        if model.is_byte(piece_id):
            pieces.append(Piece(bytes([int(token.strip("<>"), 16)]), score, True))
        elif not (
            model.is_control(piece_id)
            or model.is_unknown(piece_id)
            or model.is_unused(piece_id)
        ):
            pieces.append(Piece(token.replace(_WORD_START_MARKER, " ").encode(), score))
    return pieces
