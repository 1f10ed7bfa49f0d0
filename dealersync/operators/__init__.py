"""DataFrame operators: change-feed folds, keyed merges and manager chains."""
