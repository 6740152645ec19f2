"""Full load jobs (feeds to bronze, bronze to silver, silver to gold) with audit logging and resumable runs."""
