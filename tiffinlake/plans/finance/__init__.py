"""Settlement, refund, payout and revenue jobs, with their SQL definitions."""
