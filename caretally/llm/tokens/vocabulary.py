"""Locate and load ``tokenizers`` files and detect their tokenizer type."""

import json
import os
from functools import cached_property
from pathlib import Path

from tokenizers import Tokenizer

from caretally.llm.tokens.chunks import lies_within_chunks
from caretally.llm.tokens.merges import MergeTable

# Preprocessing steps of the two tokenizer types for which chunked encoding is known to match whole-text encoding.
_BYTE_LEVEL_STEPS = [
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}
]
_LOWERCASE_WORD_STEPS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
]


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file. ``directory`` defaults to the ``TOKENIZER_DIR`` environment variable."""
    return str(Path(directory or os.environ["TOKENIZER_DIR"], name))


class Vocabulary:
    """A tokenizer definition that is serialized with the job, so executors do not need access to the file."""

    def __init__(self, path: str):
        self._definition = Path(path).read_text(encoding="utf-8")
        config = json.loads(self._definition)
        self.is_byte_level = (
            _is_bpe_with_steps(_BYTE_LEVEL_STEPS, config)
            and not config["model"]["end_of_word_suffix"]
        )
        self.is_lowercase_words = _is_bpe_with_steps(_LOWERCASE_WORD_STEPS, config)

    @cached_property
    def tokenizer(self) -> Tokenizer:
        """The ``Tokenizer`` with truncation and padding disabled, single-threaded by default as a task has one core."""
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def merges(self) -> MergeTable:
        """The merge table of a BPE vocabulary."""
        return MergeTable(json.loads(self._definition)["model"])


def _is_bpe_with_steps(expected_steps: list[dict], config: dict) -> bool:
    stages = (
        (config["normalizer"], "normalizers"),
        (config["pre_tokenizer"], "pretokenizers"),
    )
    steps = [
        step
        for stage, steps_key in stages
        if stage
        for step in stage.get(steps_key, [stage])
    ]
    model = config["model"]
    return (
        len(steps) == len(expected_steps)
        and all(
            step | expected == step
            for step, expected in zip(steps, expected_steps, strict=True)
        )
        and model.get("type") == "BPE"
        and not any(
            map(model.get, ("dropout", "continuing_subword_prefix", "ignore_merges"))
        )
        and MergeTable.accepts(model)
        and all(map(lies_within_chunks, config["added_tokens"]))
    )
