"""Column expressions: timestamp parsing, risk classes, labels, scores and hashing."""
