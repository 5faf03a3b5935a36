"""Models trained on the tables, each with separate training and scoring steps."""
