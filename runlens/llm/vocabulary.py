"""Load the vocabulary and merge rules of a byte-level BPE tokenizer from its JSON file."""

import json
import os
from dataclasses import dataclass
from pathlib import Path

import numpy as np

DEFAULT_FILE = "byte_bpe_50k.json"

# Bytes serialized as their own code point. The rest map to consecutive code points from U+0100.
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))
# Unsupported tokenizer options that change merge behaviour or special token matching.
_MODEL_OPTIONS = (
    "dropout",
    "continuing_subword_prefix",
    "end_of_word_suffix",
    "ignore_merges",
)
_SPECIAL_OPTIONS = ("single_word", "lstrip", "rstrip")


@dataclass(frozen=True)
class Vocabulary:
    """BPE vocabulary. `tokens` maps ids to bytes; `merges` has (left, right, merged) ids by rank."""

    tokens: list[bytes]
    byte_ids: np.ndarray
    merges: np.ndarray
    special: dict[str, int]

    @property
    def id_type(self) -> str:
        """The smallest little-endian NumPy dtype that fits every token id."""
        return "<u2" if len(self.tokens) <= 1 << 16 else "<u4"


def load_vocabulary(path: str | Path | None = None) -> Vocabulary:
    """Load a `tokenizers` JSON file, defaulting to the 50k vocabulary in `$TOKENIZER_DIR`."""
    path = Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE))
    config = json.loads(path.read_text(encoding="utf-8"))
    if not _is_plain_byte_level(config):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
    ids = config["model"]["vocab"]
    merges = config["model"]["merges"]
    special = {token["content"]: token["id"] for token in config["added_tokens"]}

    non_printable_bytes = [byte for byte in range(256) if byte not in _PRINTABLE_BYTES]
    code_point_to_byte = {
        0x100 + index: byte for index, byte in enumerate(non_printable_bytes)
    }
    bytes_to_id = {
        token.translate(code_point_to_byte).encode("latin-1"): token_id
        for token, token_id in ids.items()
        if token not in special
    }
    id_to_bytes = {token_id: token for token, token_id in bytes_to_id.items()}
    id_to_bytes |= {token_id: token.encode() for token, token_id in special.items()}
    merge_pairs = (
        merge.split(" ") if isinstance(merge, str) else merge for merge in merges
    )
    merge_ids = [
        (ids[left], ids[right], ids[left + right]) for left, right in merge_pairs
    ]
    return Vocabulary(
        tokens=[
            id_to_bytes.get(token_id, b"") for token_id in range(max(id_to_bytes) + 1)
        ],
        byte_ids=np.array([bytes_to_id[bytes([byte])] for byte in range(256)]),
        merges=np.array(merge_ids, np.int64).reshape(-1, 3),
        special=special,
    )


def _is_plain_byte_level(config: dict) -> bool:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    added_tokens = config["added_tokens"]
    return (
        model["type"] == "BPE"
        and config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(model.get(option) for option in _MODEL_OPTIONS)
        and not any(
            token[option] for token in added_tokens for option in _SPECIAL_OPTIONS
        )
    )
