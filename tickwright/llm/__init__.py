"""Text operators for preparing training corpora: deduplication, scoring, scanning, mixing and encoding."""
