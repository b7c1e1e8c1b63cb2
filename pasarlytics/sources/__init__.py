"""Table reads and writes, and decoding of uploaded export files."""
