"""Loaders for byte-level BPE vocabularies: tiktoken rank files and Hugging Face tokenizers JSON files."""

import base64
import json
import os
from dataclasses import dataclass, field
from itertools import count
from pathlib import Path
from typing import NamedTuple, Self

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"


class MergeRules(NamedTuple):
    """Token bytes by ID and merge ranks by ID pair. The lowest-ranked pair merges first, into `results[rank]`."""

    tokens: list[bytes]
    ranks: dict[tuple[int, int], int]
    results: list[int]
    # Whether a piece found in the vocabulary is emitted directly, even if no merge sequence produces it.
    whole_pieces: bool


@dataclass(frozen=True)
class Vocabulary:
    """Contents of a vocabulary file, serialized with tasks so executors don't need access to the file."""

    name: str
    content: bytes = field(repr=False)

    @classmethod
    def load(cls, name: str, directory: str | None = None) -> Self:
        """Load a `.tiktoken` or `.json` file from `directory`, which defaults to `$TOKENIZER_DIR`."""
        return cls(
            name,
            Path(directory or os.environ[TOKENIZER_DIR_ENV_VAR], name).read_bytes(),
        )

    def rules(self) -> MergeRules:
        return (
            _parse_merge_list(self.content)
            if self.name.endswith(".json")
            else _parse_ranked_tokens(self.content)
        )


def _parse_ranked_tokens(content: bytes) -> MergeRules:
    """Parse a tiktoken rank file. Two tokens merge if their concatenation is a token, whose ID is the merge rank."""
    token_to_id = {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, content.splitlines())
    }
    ranks = {
        (token_to_id[token[:split_pos]], token_to_id[token[split_pos:]]): rank
        for token, rank in token_to_id.items()
        for split_pos in range(1, len(token))
        if token[:split_pos] in token_to_id and token[split_pos:] in token_to_id
    }
    tokens = _order_tokens_by_id(token_to_id)
    return MergeRules(tokens, ranks, list(range(len(tokens))), whole_pieces=True)


def _parse_merge_list(content: bytes) -> MergeRules:
    """Parse a tokenizers JSON file, which lists merges in rank order and encodes bytes as printable characters."""
    config = json.loads(content)
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    settings = (
        model["type"],
        pre_tokenizer.get("type"),
        pre_tokenizer.get("add_prefix_space"),
        pre_tokenizer.get("use_regex", True),
    )
    if config["normalizer"] or settings != ("BPE", "ByteLevel", False, True):
        raise ValueError(
            "Only byte-level BPE without normalizer and without an added space is supported"
        )
    placeholder_code_points = count(256)
    unicode_to_byte = {
        (
            value
            if chr(value).isprintable() and value != 0x20
            else next(placeholder_code_points)
        ): value
        for value in range(256)
    }
    token_to_id = model["vocab"]
    merges = [
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model["merges"]
    ]
    return MergeRules(
        _order_tokens_by_id(
            {
                token.translate(unicode_to_byte).encode("latin-1"): token_id
                for token, token_id in token_to_id.items()
            }
        ),
        {
            (token_to_id[left], token_to_id[right]): rank
            for rank, (left, right) in enumerate(merges)
        },
        [token_to_id[left + right] for left, right in merges],
        whole_pieces=model.get("ignore_merges", False),
    )


def _order_tokens_by_id(token_to_id: dict[bytes, int]) -> list[bytes]:
    id_to_token = {token_id: token for token, token_id in token_to_id.items()}
    return [id_to_token.get(token_id, b"") for token_id in range(max(id_to_token) + 1)]
