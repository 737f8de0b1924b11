"""DataFrame-to-DataFrame operators over bars, features, labels and predictions."""
