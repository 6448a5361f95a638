"""Train, tune, explain and persist MLlib binary classifiers with named feature slots."""
