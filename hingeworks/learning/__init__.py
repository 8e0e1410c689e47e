"""Linear SVM training and tuning, with multiple models sharing each pass over the data."""
