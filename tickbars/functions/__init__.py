"""Column expressions: payload decoding, time conversions, labels and bands."""
