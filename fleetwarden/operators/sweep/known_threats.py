"""Published indicators of the April 2026 attack, used when a fleet has no threat list."""

from fleetwarden.operators.sweep.threats import Threats

KNOWN_THREATS = Threats(
    # Plugins that shipped with the backdoor.
    slugs=(
        "accordion-and-accordion-slider",
        "album-and-image-gallery-plus-lightbox",
        "audio-player-with-playlist-ultimate",
        "blog-designer-for-post-and-widget",
        "countdown-timer-ultimate",
        "featured-post-creative",
        "footer-mega-grid-columns",
        "hero-banner-ultimate",
        "html5-videogallery-plus-player",
        "meta-slider-and-carousel-with-lightbox",
        "popup-anything-on-click",
        "portfolio-and-projects",
        "post-category-image-with-grid-and-slider",
        "post-grid-and-filter-ultimate",
        "preloader-for-website",
        "product-categories-designs-for-woocommerce",
        "sp-faq",
        "sliderspack-all-in-one-image-sliders",
        "sp-news-and-widget",
        "styles-for-wp-pagenavi-addon",
        "ticker-ultimate",
        "timeline-and-history-slider",
        "woo-product-slider-and-carousel-with-category",
        "wp-blog-and-widgets",
        "wp-featured-content-and-slider",
        "wp-logo-showcase-responsive-slider-slider",
        "wp-responsive-recent-post-slider",
        "wp-slick-slider-and-image-carousel",
        "wp-team-showcase-and-slider",
        "wp-testimonial-with-widget",
        "wp-trending-post-slider-and-widget",
    ),
    # Strings found in the backdoor's source code.
    signatures=(
        "fetch_ver_info",
        "version_info_clean",
        "wpos_analytics_anl",
        "Plugin Wpos Analytics Data Starts",
        "analytics.essentialplugin.com",
    ),
    # The attacker's command-and-control (C2) domain.
    c2_domains=("essentialplugin.com",),
)
