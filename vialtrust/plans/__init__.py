"""Layer builders of the licensing job: bronze, silver, gold, compliance, fraud, reports."""
