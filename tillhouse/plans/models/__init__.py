"""Machine learning models. Each persists its fitted parameters and scores from the saved model."""
