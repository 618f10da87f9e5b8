"""Don't-know (DK) risk scoring for allocations, and the reports and views built on it."""
