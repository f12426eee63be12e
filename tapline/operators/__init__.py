"""DataFrame operators: cleaning, quality, gold, reports, run metrics, listing ids."""
