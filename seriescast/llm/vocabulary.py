"""Where tokenizer models come from."""

from __future__ import annotations

import os
from pathlib import Path


def read_model(path: str | None = None) -> bytes:
    """A SentencePiece model file; by default the 32k one in the folder that ``TOKENIZER_DIR`` names."""
    return Path(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")).read_bytes()
