"""Read the vocabulary file of a public tokenizer as word pieces.

A piece is a byte string. Word-initial pieces start with a space; all others are continuation
pieces.
"""

import base64
import json
from collections.abc import Iterable
from pathlib import Path

WORD_START = b" "


def read_pieces(path: str) -> frozenset[bytes]:
    """Read pieces from a `vocab.txt`, tokenizer `.json`, `.tiktoken` or SentencePiece `.model`."""
    file = Path(path)
    if file.suffix == ".tiktoken":
        return frozenset(map(base64.b64decode, file.read_bytes().split()[::2]))
    if file.suffix == ".model":
        return _sentencepiece_pieces(file)
    if file.suffix != ".json":
        return word_pieces(file.read_text(encoding="utf-8").split("\n"))
    model = json.loads(file.read_text(encoding="utf-8"))["model"]
    if model.get("continuing_subword_prefix"):
        return word_pieces(model["vocab"], model["continuing_subword_prefix"])
    if model.get("end_of_word_suffix"):
        raise ValueError(
            f"{file.name} marks the ends of words; word pieces mark their beginnings"
        )
    return _byte_level_pieces(model["vocab"])


def word_pieces(
    tokens: Iterable[str], continuation_prefix: str = "##"
) -> frozenset[bytes]:
    """Convert WordPiece tokens to pieces. `continuation_prefix` marks non-initial subwords."""
    return frozenset(
        (
            token.removeprefix(continuation_prefix).encode()
            if token.startswith(continuation_prefix) and token != continuation_prefix
            else WORD_START + token.encode()
        )
        for token in tokens
        if token
    )


def _byte_level_pieces(tokens: Iterable[str]) -> frozenset[bytes]:
    """Decode byte-level BPE tokens, which store printable bytes as is and others from U+0100 up."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    non_printable = sorted(set(range(256)) - printable)
    byte_decoder = {0x100 + index: byte for index, byte in enumerate(non_printable)}
    return frozenset(
        token.translate(byte_decoder).encode("latin-1") for token in tokens
    )


def _sentencepiece_pieces(file: Path) -> frozenset[bytes]:
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=str(file))
    pieces = set()
    for piece_id in range(model.get_piece_size()):
        token = model.id_to_piece(piece_id)
        if model.is_byte(piece_id):
            pieces.add(bytes([int(token.strip("<>"), 16)]))
        elif not (model.is_control(piece_id) or model.is_unknown(piece_id)):
            pieces.add(token.replace("▁", " ").encode())
    return frozenset(pieces)
