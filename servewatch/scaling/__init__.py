"""Building blocks that keep joins and ordered scans parallel under data skew."""
