"""Rankings, summaries and audits of athletes, coaches and medals."""
