"""Update an existing warehouse without a full reload. All jobs are idempotent."""
