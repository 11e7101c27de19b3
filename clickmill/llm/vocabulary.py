"""Where tokenizer files lie: the folder that TOKENIZER_DIR names on the driver and every worker."""

from __future__ import annotations

import os


def tokenizer_file(name: str = "byte_bpe_50k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
