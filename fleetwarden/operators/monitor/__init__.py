"""Monitor each domain's ASP.NET hosting setting and alert on changes."""
