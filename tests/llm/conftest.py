"""Dataset fixtures for the corpus tests."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
