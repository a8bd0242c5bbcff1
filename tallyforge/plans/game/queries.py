"""Game analytics queries, each run against a directory of raw Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyforge.plans.game import (
    audience,
    economy,
    experiments,
    inflation,
    items,
    marts,
    offers,
    payer_models,
    players,
    retention,
    skill,
    styles,
)
from tallyforge.plans.game.export import export_game_star
from tallyforge.plans.game.tables import (
    INPUTS,
    GameTables,
    cleaning_report,
    deliver_clean_tables,
)
from tallyforge.plans.star import export_from_parquet
from tallyforge.sources.tables import RawTables
from tallyforge.sources.workspace import make_unique_path


def _load_game_tables(spark: SparkSession, data_dir: str) -> GameTables:
    return GameTables(RawTables(spark, data_dir))


def _features(game: GameTables) -> DataFrame:
    return players.player_features(
        game.players, game.sessions, game.match_log, game.payments
    )


def _load_daily_player_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    return audience.daily_player_sets(
        _load_game_tables(spark, data_dir).timed_session_log
    )


def _player_outcomes(game: GameTables) -> DataFrame:
    labelled_players = players.with_payer_flag(game.players, game.purchase_log)
    return players.with_last_active_day(labelled_players, game.session_log)


def game_clean_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the six cleaned tables to a new shared directory and return the cleaning report."""
    raw = RawTables(spark, data_dir)
    return cleaning_report(
        raw, deliver_clean_tables(raw, make_unique_path(spark, "game-clean"))
    )


def game_clean_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sessions with parsed timestamps and no exact duplicates or negative durations."""
    return _load_game_tables(spark, data_dir).sessions


def game_player_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down installs by source and platform."""
    return audience.player_mix(_load_game_tables(spark, data_dir).players)


def game_daily_active_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily active player counts (DAU) with their peak and mean."""
    return audience.daily_active_summary(
        _load_game_tables(spark, data_dir).timed_session_log
    )


def game_active_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact daily, weekly and monthly active player counts in one scan."""
    return audience.active_by_period(_load_daily_player_sets(spark, data_dir))


def game_stickiness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare daily active players with those in the trailing 7-day and 28-day windows."""
    return audience.stickiness(_load_daily_player_sets(spark, data_dir))


def game_weekly_player_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, retained, reactivated and churned players per week."""
    return audience.weekly_flows(_load_daily_player_sets(spark, data_dir))


def game_play_styles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's behaviour features and the nearest of five play style clusters."""
    game = _load_game_tables(spark, data_dir)
    event_tables = game.sessions, game.matches, game.coins, game.payments
    return styles.cluster_play_styles(
        styles.player_behaviour_features(game.players, *event_tables)
    )


def approx_active_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily, weekly and monthly active player counts in one scan using sketches."""
    return audience.estimate_active(
        _load_game_tables(spark, data_dir).timed_session_log
    )


def game_flow_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the coins issued by faucets with the coins removed by sinks."""
    return economy.flow_balance(_load_game_tables(spark, data_dir).coins)


def game_daily_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily faucet and sink totals with cumulative net coins."""
    return economy.daily_flow(_load_game_tables(spark, data_dir).coins)


def game_inflation_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the inflation contribution and amount trends of each faucet and sink."""
    game = _load_game_tables(spark, data_dir)
    return inflation.inflation_drivers(game.ledger, game.players, game.ledger_log)


def game_wallet_pressure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the typical net coin balance and how many players have a surplus."""
    return economy.wallet_balance_summary(_load_game_tables(spark, data_dir).coins)


def approx_wallet_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate percentiles of net coin balance per player, from the 1st to the 99th."""
    return economy.wallet_quantiles(_load_game_tables(spark, data_dir).coins)


def game_wallet_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact percentiles of net coin balance per player, from the 1st to the 99th."""
    return economy.wallet_percentiles(_load_game_tables(spark, data_dir).coins)


def game_transaction_rhythm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rolling variability of each player's last 20 amounts and time to next transaction."""
    return economy.transaction_cadence(_load_game_tables(spark, data_dir).ledger_log)


def game_running_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each wallet's running balance after every transaction."""
    return economy.running_balance(_load_game_tables(spark, data_dir).ledger_log)


def game_top_wallets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top eight players by coin balance, with their peak balances."""
    return economy.top_wallets(_load_game_tables(spark, data_dir).ledger_log)


def game_item_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test each played item's win rate against 50% and classify its balance."""
    game = _load_game_tables(spark, data_dir)
    return items.item_balance(game.matches, game.items)


def game_premium_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare premium and free item win rates to assess pay-to-win risk."""
    game = _load_game_tables(spark, data_dir)
    return items.premium_gap(game.matches, game.items)


def game_item_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank items by descending win rate."""
    return items.item_rank(_load_game_tables(spark, data_dir).matches)


def game_item_skill_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each item's advantage over other items, controlling for player skill."""
    return skill.item_skill_effect(
        _load_game_tables(spark, data_dir).matches.drop("match_duration_min")
    )


def game_item_control_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly item win rates, flagging those outside the control limits around 50%."""
    return items.control_chart(_load_game_tables(spark, data_dir).matches)


def game_retention_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of installs active on each of days 0 to 30 since install."""
    game = _load_game_tables(spark, data_dir)
    return retention.retention_curve(game.players, game.session_log)


def game_retention_checkpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return overall day 1, 7 and 30 retention and the drop-off after the first day."""
    return retention.retention_checkpoints(game_retention_curve(spark, data_dir))


def game_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return day 1, 7 and 30 retention by weekly install cohort."""
    game = _load_game_tables(spark, data_dir)
    return retention.cohort_retention(game.players, game.session_log)


def game_active_day_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's set of active days since install."""
    return retention.active_day_sets(_load_game_tables(spark, data_dir).session_log)


def game_churn_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate survival probability by day, treating still-active players as right-censored."""
    return retention.churn_survival(
        _load_game_tables(spark, data_dir).timed_session_log
    )


def game_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count players at each funnel stage: install, first match, day 1 return and purchase."""
    game = _load_game_tables(spark, data_dir)
    return retention.funnel(
        game.players, game.session_log, game.match_log, game.purchase_log
    )


def game_monetization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return payer rate, revenue per install (ARPU) and revenue per payer (ARPPU)."""
    game = _load_game_tables(spark, data_dir)
    return players.monetization(game.players, game.payments)


def game_spender_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the early behaviour of payers and non-payers."""
    return players.spender_comparison(_features(_load_game_tables(spark, data_dir)))


def game_ab_test_design(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the A/B test sample size and minimum detectable effect for five metrics."""
    game = _load_game_tables(spark, data_dir)
    metrics = experiments.player_metrics(
        game.players, game.session_log, game.coins, game.payments
    )
    return experiments.estimate_sample_sizes(metrics)


def game_one_hot_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode each player's platform and acquisition channel as model features."""
    return payer_models.one_hot_features(_load_game_tables(spark, data_dir).players)


def game_stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split players into training and test sets, stratified by payer status."""
    game = _load_game_tables(spark, data_dir)
    labelled_players = players.with_payer_flag(
        game.players.select("player_id"), game.purchase_log
    )
    return payer_models.split_players(labelled_players)


def game_payer_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each player's probability of becoming a payer."""
    return payer_models.payer_scores(_features(_load_game_tables(spark, data_dir)))


def game_payer_model_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the payer model's confusion matrix counts, accuracy and AUC on the test split."""
    return payer_models.payer_model_report(game_payer_scores(spark, data_dir))


def game_payer_odds_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the payer model's features by odds ratio."""
    return payer_models.payer_odds_ratios(_features(_load_game_tables(spark, data_dir)))


def game_first_offer_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the payer model as of a cutoff, then score later installs for a first offer."""
    candidates = offers.offer_candidates(_load_game_tables(spark, data_dir))
    model_dir = make_unique_path(spark, "offer-model")
    offers.train_offer_model(candidates, model_dir)
    return offers.select_first_offers(candidates, model_dir)


def game_payer_rule_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the rule "five or more early sessions" as a baseline payer classifier."""
    game = _load_game_tables(spark, data_dir)
    labelled_players = players.with_payer_flag(game.players, game.purchase_log)
    return payer_models.session_rule_evaluation(
        players.with_early_sessions(labelled_players, game.sessions)
    )


def game_lifetime_value_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's actual lifetime spend and the value predicted from early behaviour."""
    return payer_models.lifetime_values(_features(_load_game_tables(spark, data_dir)))


def game_dim_player(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the player dimension."""
    game = _load_game_tables(spark, data_dir)
    sessions = game.sessions_through(players.LAST_EARLY_DAY)
    return marts.dim_player(game.players, sessions, game.match_log, game.payments)


def game_dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the date dimension for the daily fact table."""
    game = _load_game_tables(spark, data_dir)
    return marts.dim_date(
        marts.event_dates(
            game.ledger_log, game.session_log, game.match_log, game.purchase_log
        )
    )


def game_fact_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily economy fact table without a CSV round trip."""
    game = _load_game_tables(spark, data_dir)
    return marts.fact_daily_economy(
        game.coins, game.timed_session_log, game.match_times, game.payments
    )


def game_kpi_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the six headline KPIs for the game dashboard."""
    game = _load_game_tables(spark, data_dir)
    return marts.kpi_cards(
        _player_outcomes(game), game.coins, game.matches, game.payments
    )


def game_kpi_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return payer rate and rolling retention for every platform and channel slice."""
    return marts.kpi_slices(_player_outcomes(_load_game_tables(spark, data_dir)))


def game_star_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full CSV-to-star-schema job and return the unrounded daily fact table."""
    export = export_from_parquet(spark, data_dir, INPUTS, export_game_star)
    return export.tables["fact_daily_economy"]
