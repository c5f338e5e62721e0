"""DataFrame-to-DataFrame operators. Each works unchanged on a stream where
its semantics allow (features, decoding, encoding and frozen-model scoring)."""
