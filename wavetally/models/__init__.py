"""Models trained on the survey answers."""
