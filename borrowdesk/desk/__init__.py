"""Daily reports for the sales-trading desk: sector pressure, the watchlist, diagnostics and the memo."""
