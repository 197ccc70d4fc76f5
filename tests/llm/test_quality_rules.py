"""Tests for compression bands and heuristic quality rules. The low-quality text is synthetic."""

import base64
import pydoc_data.topics
import random

import pytest

from servewatch.llm.quality_rules import CompressionBand, QualityLimits


def random_base64_text(n_lines: int) -> str:
    return base64.encodebytes(random.Random(1).randbytes(57 * n_lines)).decode()


def test_bands_must_cover_every_length():
    with pytest.raises(ValueError):
        QualityLimits(bands=(CompressionBand(10, 0, 1),))
