SELECT * FROM ${after_landing(daily_overview)}
