"""DataFrame-to-DataFrame operators over bars: cleaning, staging, resampling, indicators, alignment, checks."""
