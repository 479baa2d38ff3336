"""Made-up pages with their main text marked, from which the page model is trained.

``data-main`` marks an element as main text with all it holds, ``data-other`` as
anything else; elements without a mark are like their parent.  A page without
``data-main`` is main text as a whole, but for what ``data-other`` marks.
"""

_SENTENCE = "The river rose slowly through the night, and by morning the lower fields were under water."
_LONG = " ".join([_SENTENCE, "Nobody in the village had seen such a flood before.", _SENTENCE])
_LINKS = "".join(f'<li><a href="/{w}">{w}</a></li>' for w in ("Home", "News", "Culture", "About us", "Contact"))

PAGES = (
    f"<html><body><nav><ul>{_LINKS}</ul></nav><article data-main><h1>A flood in the valley</h1><p>{_LONG}</p><p>{_SENTENCE}"
    f"</p></article><footer>&copy; Valley Post. All rights reserved.</footer></body></html>",
    f'<body><nav><ul>{_LINKS}</ul></nav><div class="ad">{_SENTENCE}</div><article data-main><h1>Short note</h1><p>Brief.</p>'
    f"<p>one | two | three</p></article><footer>&copy; site {_SENTENCE}</footer></body>",
    f'<body><div class="ad">{_LONG}</div><article data-main><h1>Late trains</h1><p>{_SENTENCE}</p><div class="ad" data-other>'
    f'Buy two, get one free today.</div><p>{_LONG}</p></article><aside><p>{_SENTENCE}</p></aside></body>',
    f'<body><header><div class="logo">Daily Lamp</div><p>{_SENTENCE}</p></header><main data-main><h1>The lamp maker</h1>'
    f"<p>{_LONG}</p><h2>Early years</h2><p>{_SENTENCE}</p><ul><li>Glass and brass</li><li>Oil and wick</li></ul></main>"
    f'<section class="comments"><h3>Comments</h3><div class="comment"><p>{_SENTENCE}</p></div></section></body>',
    f'<body><div id="header"><h1>Night Journal</h1></div><div id="menu"><ul>{_LINKS}</ul></div><div id="content" data-main>'
    f'<h2>On walking</h2><p>{_LONG}</p><blockquote>{_SENTENCE}</blockquote><p>{_LONG}</p></div><div id="sidebar"><h3>Popular'
    f'</h3><p>{_SENTENCE}</p></div><div id="footer"><p>{_SENTENCE}</p></div></body>',
    f'<body><div class="cookie-notice"><p>We use cookies. {_SENTENCE}</p><button>Accept</button></div><div class="post" data-main>'
    f'<h1>Bread at home</h1><p>{_SENTENCE}</p><table><tr><td>Flour</td><td>500 g</td></tr></table><p>{_LONG}</p></div>'
    f'<form class="search"><label>Search this site</label><p>{_SENTENCE}</p></form></body>',
    f'<body><article data-main><h1>The orchard</h1><p>{_LONG}</p><aside data-other><p>Related: {_SENTENCE}</p></aside><p>{_LONG}</p>'
    f'<section class="comments" data-other><h2>Reader comments</h2><article class="comment"><p>{_LONG}</p></article></section>'
    f"</article><footer><p>{_SENTENCE}</p></footer></body>",
    f'<body><div class="wrapper"><div class="topbar banner">{_SENTENCE}</div><div class="entry-content" data-main><p>{_LONG}</p>'
    f'<p>{_SENTENCE}</p><pre>a = b + c</pre></div><div class="newsletter"><p>Subscribe now. {_SENTENCE}</p><form><p>Your '
    f'address</p></form></div><div class="related-posts"><ul>{_LINKS}</ul></div></div></body>',
    f'<body><article data-main><header><h1>Stone bridges</h1></header><p>{_SENTENCE}</p><figure><figcaption>A bridge in spring.'
    f'</figcaption></figure><nav class="toc" data-other><ul>{_LINKS}</ul></nav><p>{_LONG}</p><form data-other><p>Rate this page'
    f'</p></form><footer data-other>Filed under bridges</footer></article><div class="share social">Share this</div></body>',
    f'<body><div class="notice alert"><p>{_LONG}</p></div><article data-main><p>{_SENTENCE}</p></article><div class="sponsor promo">'
    f"<p>{_LONG}</p></div><footer><div><p>{_LONG}</p></div></footer></body>",
    f'<body><aside class="sidebar"><div><h2>More</h2><p>{_LONG}</p></div></aside><main data-main><div><section><h2>Salt</h2><p>{_LONG}'
    f'</p></section><section><h2>Trade</h2><p>{_SENTENCE}</p></section></div></main><div class="popup modal"><p>{_SENTENCE}</p></div></body>',
    f'<body><div class="masthead"><p>{_SENTENCE}</p></div><div class="story" data-main><h1>Harbour lights</h1><p>{_LONG}</p></div>'
    f'<div class="advert"><p>{_SENTENCE}</p></div><div class="subscribe newsletter"><p>{_LONG}</p></div><div class="comments"><div '
    f'class="reply"><p>{_LONG}</p></div></div></body>',
    f'<body><nav class="breadcrumb"><ul>{_LINKS}</ul></nav><div class="article-body" data-main><h2>Winter bees</h2><p>{_SENTENCE}</p>'
    f'<ol><li>Feed them early</li><li>Keep the hive dry</li></ol><table><tr><td>May</td><td>12</td></tr></table></div><div class="share">'
    f'<p>Share: {_SENTENCE}</p></div><div class="copyright"><p>{_SENTENCE}</p></div></body>',
    f'<body><div class="cookie consent"><p>{_LONG}</p></div><main data-main><article><header><h1>Paper boats</h1></header><p>{_LONG}</p>'
    f'<figure><figcaption>Folded in a minute.</figcaption></figure><blockquote><p>{_SENTENCE}</p></blockquote></article></main>'
    f'<aside class="related"><h3>Read next</h3><p>{_SENTENCE}</p></aside><form class="login"><label>Name</label><p>{_SENTENCE}</p></form></body>',
    f'<body><div class="page"><div class="widget sidebar"><p>{_LONG}</p></div><div class="main-content" data-main><p>{_SENTENCE}</p><section>'
    f'<h3>Tools</h3><pre>make all</pre><p>{_LONG}</p></section></div><div class="popup overlay"><p>{_LONG}</p><button>Close</button></div>'
    f'</div><footer class="footer"><ul>{_LINKS}</ul><p>{_SENTENCE}</p></footer></body>',
    f'<body><header class="site-header" data-other><ul>{_LINKS}</ul><p>{_SENTENCE}</p></header><p>{_LONG}</p><p>{_SENTENCE}</p>'
    f'<div class="ads" data-other><p>{_SENTENCE}</p></div><div class="social follow" data-other>{_SENTENCE}</div></body>',
    # Pages with little around their text, or nothing.
    f'<div class="content" data-main><p>{_LONG}</p></div>',
    f'<body><nav><ul>{_LINKS}</ul></nav><div id="content" data-main><p>{_SENTENCE}</p></div><footer><p>{_SENTENCE}</p></footer></body>',
    f'<body><div role="navigation"><ul>{_LINKS}</ul></div><div role="main" data-main><p>{_SENTENCE}</p></div><div role="complementary"><p>{_LONG}</p></div></body>',
    f'<body><div role="banner"><p>{_SENTENCE}</p></div><div role="main" data-main>Brief.</div></body>',
    f'<body><p>{_SENTENCE}</p></body>',
    '<body><p>Brief.</p><p>one | two</p></body>',
    f'<body><div><p>{_LONG}</p><p>{_SENTENCE}</p></div></body>',
    f'<body><h1>Old wells</h1>{_LONG}<br><br>{_SENTENCE}<br>{_LONG}</body>',
    f'<body><nav data-other><ul>{_LINKS}</ul></nav><h1>Tin roofs</h1><p>{_LONG}</p><table><tr><td>May</td><td>12</td></tr></table>'
    f'<aside data-other><p>{_LONG}</p></aside><footer data-other><p>{_SENTENCE}</p></footer></body>',
    f'<body><div id="menu" data-other><ul>{_LINKS}</ul></div><div class="box"><h2>Ferries</h2><p>{_SENTENCE}</p><ul><li>North</li>'
    f'<li>South</li></ul></div><div class="comments" data-other><p>{_LONG}</p></div><div class="cookie notice" data-other><p>{_LONG}</p></div>'
    f'<form data-other><p>{_SENTENCE}</p></form><div id="footer" data-other>&copy; {_SENTENCE}</div></body>',
    f"{_LONG}\n{_SENTENCE}",
    "Brief.",
    f'<p>{_SENTENCE}</p><p>{_LONG}</p><div class="cookie" data-other><p>{_SENTENCE}</p></div>',
    f'<body><nav data-other><a href="/">Home</a></nav><div><p>{_SENTENCE}</p></div><footer data-other>&copy; Post</footer></body>',
    f'<body><header data-other><a href="/">Home</a></header><div class="wrap"><div class="inner"><div><h1>Clay</h1><div>{_LONG}</div>'
    f'<div><p>{_SENTENCE}</p></div></div></div></div><footer data-other><p>{_SENTENCE}</p></footer></body>',
    f'<body><nav><a href="/">Home</a></nav><main data-main>{_SENTENCE}</main><footer>&copy; Post</footer></body>',
    f'<body><article data-main>{_LONG}</article><aside><p>{_SENTENCE}</p></aside></body>',
    f'<body><nav><ul>{_LINKS}</ul></nav><main data-main><div><div><p>{_SENTENCE}</p></div></div></main><div class="ad"><p>{_LONG}</p></div></body>',
    f"<nav data-other>{_SENTENCE}</nav>",
    '<body><nav data-other>Home and news</nav></body>',
    f'<body><p>{_SENTENCE}</p><nav data-other><p>{_SENTENCE}</p></nav><header data-other><p>{_SENTENCE}</p></header></body>',
    f'<body><div><p>{_LONG}</p></div><article class="comment" data-other><p>{_SENTENCE}</p></article><article class="reply" data-other>'
    f'{_SENTENCE}</article></body>',
)
