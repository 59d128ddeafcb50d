"""The batch jobs by name, each a function of ``(spark, source)`` and perhaps ``as_of`` or ``state``."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from likelens.plans import (accounts, approx, archive, bursts, checks, cleaning, graph, incremental,
                            likers, models, people, recommendations, sales, search, social, text,
                            together, users, validation)

Job = Callable[..., DataFrame]

JOBS: dict[str, Job] = {
    "viral_posts": social.viral_posts_job,
    "top_recent_posts": social.top_recent_posts_job,
    "posts_view": social.posts_view_job,
    "recent_posts": social.recent_posts_job,
    "daily_likes": social.daily_likes_job,
    "like_moving_average": social.like_moving_average_job,
    "sorted_daily_likes": social.sorted_daily_likes_job,
    "viral_authors": social.viral_authors_job,
    "top_posts_all_time": social.top_posts_all_time_job,
    "top_posts_per_author": social.top_posts_per_author_job,
    "trending_posts": social.trending_posts_job,
    "posts_with_likes": social.posts_with_likes_job,
    "likes_given_per_user": social.likes_given_per_user_job,
    "author_engagement": social.author_engagement_job,
    "self_likes": social.self_likes_job,
    "repeat_likes": social.repeat_likes_job,
    "likes_before_creation": social.likes_before_creation_job,
    "first_like_latency": social.first_like_latency_job,
    "hourly_like_profile": social.hourly_like_profile_job,
    "daily_active_likers": social.daily_active_likers_job,
    "post_age_curve": social.post_age_curve_job,
    "shared_emails": social.shared_emails_job,
    "user_status_counts": social.user_status_counts_job,
    "hashtag_trends": social.hashtag_trends_job,
    "post_word_count": social.post_word_count_job,
    "dedupe_post_likes": cleaning.dedupe_post_likes_job,
    "sales_with_revenue": sales.sales_with_revenue_job,
    "revenue_by_category": sales.revenue_by_category_job,
    "avg_revenue_by_category": sales.avg_revenue_by_category_job,
    "sales_summary": sales.sales_summary_job,
    "quantity_by_product": sales.quantity_by_product_job,
    "best_seller_by_category": sales.best_seller_by_category_job,
    "product_ranking": sales.product_ranking_job,
    "category_revenue_share": sales.category_revenue_share_job,
    "product_revenue_rank": sales.product_revenue_rank_job,
    "sales_by_product_margin": sales.sales_by_product_margin_job,
    "liker_cohorts": likers.liker_cohorts_job,
    "viral_trendsetters": likers.viral_trendsetters_job,
    "post_like_retention": likers.post_like_retention_job,
    "post_search_index": search.post_search_index_job,
    "recommend_posts": recommendations.recommend_posts_job,
    "archive_accounts": archive.archive_accounts_job,
    "sales_subtotals": sales.sales_subtotals_job,
    "like_bursts": bursts.like_bursts_job,
    "co_liked_posts": together.co_liked_posts_job,
    "duplicate_accounts": accounts.duplicate_accounts_job,
    "sales_report_lines": sales.sales_report_lines_job,
    "word_count": text.word_count_job,
    "top_words": text.top_words_job,
    "people_frame": people.people_frame,
    "check_primary_key": checks.check_primary_key_job,
    "check_not_null": checks.check_not_null_job,
    "check_allowed_values": checks.check_allowed_values_job,
    "check_foreign_key": checks.check_foreign_key_job,
    "check_uuid": checks.check_uuid_job,
    "reject_bad_groups": validation.reject_bad_groups_job,
    "quarantine_bad_likes": validation.quarantine_bad_likes_job,
    "load_social_tables": validation.load_social_tables_job,
    "approx_distinct_likers": approx.approx_distinct_likers_job,
    "approx_daily_likes_quantiles": approx.approx_daily_likes_quantiles_job,
    "approx_median_price_by_category": approx.approx_median_price_by_category_job,
    "approx_top_words": approx.approx_top_words_job,
    "liker_communities": graph.liker_communities_job,
    "user_influence_rank": graph.user_influence_rank_job,
    "merge_post_likes": incremental.merge_post_likes_job,
    "incremental_viral_posts": incremental.incremental_viral_posts_job,
    "incremental_posts_view": incremental.incremental_posts_view_job,
    "bot_liker_detection": models.bot_liker_detection_job,
    "like_forecast": models.like_forecast_job,
    "viral_post_classifier": models.viral_post_classifier_job,
    "post_topic_clusters": models.post_topic_clusters_job,
    "merge_user_updates": users.merge_user_updates_job,
}
