"""Jobs that tune, test, explain and apply podium classifiers."""
