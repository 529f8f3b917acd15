"""Reports on transfers: activity, exact balances, trading patterns and estimates."""
