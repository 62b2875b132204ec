"""Readers and decoders for landed data: tables, exchange pages, chart payloads, equity exports."""
