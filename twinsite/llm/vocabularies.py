"""Locate pretrained tokenizer files. Their contents are serialized with the tasks, so executors need no local copy."""

from __future__ import annotations

import os
from pathlib import Path

from twinsite.errors import InvalidSetting


def get_vocabulary_path(name: str, tokenizer_dir: str | None = None) -> Path:
    """Return the path of a file in ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise InvalidSetting(f"name the folder that holds {name}, or set TOKENIZER_DIR")
    return Path(tokenizer_dir) / name
