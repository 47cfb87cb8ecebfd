"""Input file readers, output writers and incrementally updated tables."""
