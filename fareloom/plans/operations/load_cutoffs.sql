-- The last loaded day before and after the business date's run.
SELECT unnest([DATE '2024-01-14', DATE '2024-01-15']) AS through
