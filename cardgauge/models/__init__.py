"""Model training and rule score evaluation on historical claims."""
