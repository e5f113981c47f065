SELECT * FROM portfolio_overview
