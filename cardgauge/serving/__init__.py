"""Publishing to the serving databases used for authorisation decisions."""
