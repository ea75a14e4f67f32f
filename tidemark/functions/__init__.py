"""Column expressions used inside the jobs: ids, draws, card numbers, 32-bit
wrapping and the Avro binary encoding. All are built-in Spark expressions, so
they run inside whole-stage code generation."""
