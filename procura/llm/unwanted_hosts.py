"""What the hosts of unwanted sites are named after, by the categories of common web filters.

``STEMS`` count anywhere in a host.  ``WORDS`` are short or part of harmless words, so
they count only between dots and hyphens: ``bet`` leaves ``alphabet.org`` alone.
``HARMLESS`` names hold such a stem or word and are fine.
"""

STEMS = {
    "adult": """
        porn xxx hentai camgirl livesex freesex erotic fetish bdsm blowjob gangbang bukkake creampie deepthroat upskirt
        onlyfans xvideos xnxx xhamster redtube youjizz chaturbate stripchat livejasmin brazzers adultfriendfinder ashleymadison
    """,
    "gambling": """
        casino gambling poker roulette blackjack baccarat jackpot sportsbook bookmaker freespins slotmachine onlineslots
        videoslots togel judionline bet365 1xbet betfair unibet draftkings
    """,
    "advertising": """
        popunder popads doubleclick googlesyndication taboola outbrain criteo adnxs pubmatic propellerads exoclick clickbank
        affiliatelink paidtoclick click-here
    """,
    "medicines": """
        pills viagra levitra kamagra sildenafil tadalafil tramadol xanax phentermine oxycontin modafinil onlinepharmacy
        canadianpharmacy cheapmeds buymeds no-prescription
    """,
    "piracy": """
        warez free-download freedownload serialkey crackedsoft piratebay putlocker 123movies fmovies 1337x rarbg freemovies
    """,
    "money": """
        payday-loan paydayloan cashadvance cash-advance quickloan quick-loan fastloan fast-loan easy-money easymoney fastcash
        fast-cash make-money makemoney earn-money earnmoney free-money binaryoption binary-option forexsignal bitcoindoubler
    """,
    "fraud": """
        spam linkfarm link-farm buybacklinks buy-backlinks buyfollowers buy-followers freegiftcard free-gift-card
        replicawatch replica-watch buyessay buy-essay
    """,
}

WORDS = {
    "adult": """
        sex sexy adult adults nude nudes naked escort escorts webcams camgirls nsfw swingers erotica boobs pussy anal milf
        milfs shemale hookup hookups sexcam sexcams sexchat sexshop sexvideos
    """,
    "gambling": "bet bets betting wager wagers gamble slots bingo lotto lottery craps bookie bookies sportsbet betway bwin",
    "advertising": """
        ads advert adverts advertising adserver adservers adservice adserving adsystem adnetwork adexchange adclick adtrack
        adsense popups clicks affiliate affiliates sponsored
    """,
    "medicines": "pill meds cialis ambien",
    "piracy": "crack cracks cracked nulled keygen keygens torrent torrents",
    "money": "payday get-rich getrich",
    "fraud": "scams backlinks fakeid fake-id",
}

HARMLESS = """
    antispam anti-spam spamassassin spamhaus spamcop stopspam stop-spam adult-education adult-learning adult-literacy
    adult-care adult-social-care adult-services young-adult sex-education same-sex safe-sex anti-porn ssh-keygen
    problem-gambling problemgambling gamblingcommission gambling-commission responsible-gambling gambling-help
    oil-spills oilspills ads.harvard.edu
"""
